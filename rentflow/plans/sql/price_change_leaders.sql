-- Ten cities with the largest rise of mean price in June 2025 (at least 20 prices, a previous month).
WITH u AS (SELECT DISTINCT seq, event_time, city, price FROM listing_events WHERE op = 'upsert' AND price IS NOT NULL),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city,
             CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month, price FROM u),
m AS (SELECT city, month, avg(price) AS avg_price, count(*) AS n_prices FROM k WHERE city IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, avg_price - lag(avg_price) OVER (PARTITION BY city ORDER BY month) AS change FROM m),
c AS (SELECT * FROM t WHERE month = DATE '2025-06-01' AND n_prices >= 20 AND change IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY change DESC, city) AS INTEGER) AS position, city, avg_price, change
FROM c ORDER BY change DESC, city LIMIT 10
