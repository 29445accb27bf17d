-- Exact interpolated median price per city key and bedroom count.
WITH s AS (SELECT DISTINCT listing_id, city, price, beds FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, price, beds FROM s)
SELECT city, beds, quantile_cont(price, 0.5) AS median_price, count(*) AS n_prices
FROM k WHERE city IS NOT NULL AND price IS NOT NULL AND beds IS NOT NULL GROUP BY city, beds
