-- Rank of each city key's mean price within its month, among pairs with at least 5 prices.
WITH u AS (SELECT DISTINCT seq, event_time, city, price FROM listing_events WHERE op = 'upsert' AND price IS NOT NULL),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city,
             CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month, price FROM u),
m AS (SELECT city, month, avg(price) AS avg_price, count(*) AS n_prices FROM k WHERE city IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT month, city, avg_price, n_prices, CAST(rank() OVER (PARTITION BY month ORDER BY avg_price DESC) AS INTEGER) AS rank FROM m
