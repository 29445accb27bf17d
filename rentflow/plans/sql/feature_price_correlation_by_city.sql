-- Pearson correlation of sqfeet and price per city key with at least 30 usable listings.
WITH s AS (SELECT DISTINCT listing_id, city, price, sqfeet FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, price, CAST(sqfeet AS DOUBLE) AS x FROM s),
u AS (SELECT * FROM k WHERE city IS NOT NULL AND price IS NOT NULL AND x > 0)
SELECT city, count(*) AS n_listings,
       CASE WHEN var_pop(x) > 0 AND var_pop(price) > 0 THEN corr(x, price) END AS r
FROM u GROUP BY city HAVING count(*) >= 30
