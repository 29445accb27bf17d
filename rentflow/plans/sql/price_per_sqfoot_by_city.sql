-- Mean of price / sqfeet per trimmed lower-cased city, priced listings with positive size.
WITH s AS (SELECT DISTINCT listing_id, city, price, sqfeet FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, price, sqfeet FROM s)
SELECT city, avg(price / sqfeet) AS avg_price_per_sqft, count(*) AS n_listings
FROM k WHERE city IS NOT NULL AND price IS NOT NULL AND sqfeet > 0 GROUP BY city
