-- Count and share of each housing type per city key.
WITH s AS (SELECT DISTINCT listing_id, city, housing_type FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, housing_type FROM s),
c AS (SELECT city, housing_type, count(*) AS n_listings FROM k WHERE city IS NOT NULL GROUP BY ALL)
SELECT city, housing_type, n_listings, n_listings / sum(n_listings) OVER (PARTITION BY city) AS share FROM c
