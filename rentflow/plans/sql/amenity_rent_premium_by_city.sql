-- Priced listings of the 2025-06-30 snapshot with an amenities list, per city key and amenity:
-- counts and mean rents with and without the amenity (exact match), and the difference.
WITH s AS (SELECT DISTINCT listing_id, city, price, amenities FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
l AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, price, amenities
      FROM s WHERE price IS NOT NULL AND amenities IS NOT NULL),
a AS (SELECT unnest(['cats', 'dogs', 'smoking', 'wheelchair', 'ev_charge', 'furnished']) AS amenity),
g AS (SELECT l.city, a.amenity,
             count(*) FILTER (WHERE list_contains(l.amenities, a.amenity)) AS n_with,
             count(*) FILTER (WHERE NOT list_contains(l.amenities, a.amenity)) AS n_without,
             avg(l.price) FILTER (WHERE list_contains(l.amenities, a.amenity)) AS avg_with,
             avg(l.price) FILTER (WHERE NOT list_contains(l.amenities, a.amenity)) AS avg_without
      FROM l CROSS JOIN a WHERE l.city IS NOT NULL GROUP BY 1, 2)
SELECT city, amenity, n_with, n_without, avg_with, avg_without, avg_with - avg_without AS premium FROM g
