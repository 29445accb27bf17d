-- Listings per city key and 250-dollar price bucket.
WITH s AS (SELECT DISTINCT listing_id, city, price FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, price FROM s)
SELECT city, CAST(floor(price / 250.0) * 250.0 AS DOUBLE) AS bucket_start, count(*) AS n_listings
FROM k WHERE city IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
