-- Mean price per bedroom per city key and housing type in the 2025-06-30 snapshot.
WITH s AS (SELECT DISTINCT listing_id, city, housing_type, price, beds FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, housing_type, price, beds FROM s)
SELECT city, housing_type, avg(price / beds) AS avg_price_per_bed, count(*) AS n_listings
FROM k WHERE city IS NOT NULL AND price IS NOT NULL AND beds > 0 GROUP BY city, housing_type
