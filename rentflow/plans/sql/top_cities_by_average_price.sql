-- The ten cities with the highest mean price among those with at least 20 prices.
WITH s AS (SELECT DISTINCT listing_id, city, price FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, price FROM s),
m AS (SELECT city, avg(price) AS avg_price, count(price) AS n_prices FROM k WHERE city IS NOT NULL GROUP BY city HAVING count(price) >= 20)
SELECT CAST(row_number() OVER (ORDER BY avg_price DESC, city) AS INTEGER) AS position, city, avg_price, n_prices
FROM m ORDER BY avg_price DESC, city LIMIT 10
