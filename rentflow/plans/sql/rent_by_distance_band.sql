-- Priced listings with coordinates of the 2025-06-30 snapshot, matched to their city centre on the
-- trimmed, case-folded (city, state); haversine kilometres, bands with lower edges 0, 5, 10 and 20 km.
WITH s AS (SELECT DISTINCT listing_id, city, state, price, lat, lon FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
l AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city,
             NULLIF(upper(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') AS state, price, lat, lon
      FROM s WHERE price IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
c AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city,
             NULLIF(upper(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') AS state, lat AS clat, lon AS clon
      FROM cities),
d AS (SELECT l.state, l.city, l.price,
             2 * 6371.0 * asin(sqrt(least(pow(sin(radians(l.lat - c.clat) / 2), 2)
               + cos(radians(c.clat)) * cos(radians(l.lat)) * pow(sin(radians(l.lon - c.clon) / 2), 2), 1.0))) AS km
      FROM l JOIN c ON l.city = c.city AND l.state = c.state)
SELECT state, city,
       CASE WHEN km >= 20 THEN 20.0 WHEN km >= 10 THEN 10.0 WHEN km >= 5 THEN 5.0 ELSE 0.0 END AS band_km,
       count(*) AS n_listings, avg(price) AS avg_price, avg(km) AS avg_km
FROM d GROUP BY 1, 2, 3
