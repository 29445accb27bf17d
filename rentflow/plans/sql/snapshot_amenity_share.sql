-- Share of listings with an amenities list allowing each amenity, per snapshot date.
WITH s AS (SELECT DISTINCT snapshot_date, listing_id, amenities FROM listing_snapshots),
a AS (SELECT unnest(['cats', 'dogs', 'smoking', 'wheelchair', 'ev_charge', 'furnished']) AS amenity),
c AS (SELECT s.snapshot_date, a.amenity, count(*) FILTER (WHERE list_contains(s.amenities, a.amenity)) AS n_with,
             count(s.amenities) AS n_listed
      FROM s CROSS JOIN a GROUP BY 1, 2)
SELECT snapshot_date, amenity, n_with, n_listed, CASE WHEN n_listed > 0 THEN n_with / n_listed END AS share FROM c
