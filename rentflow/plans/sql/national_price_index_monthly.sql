-- Mean upsert price per UTC month and its percentage change.
WITH u AS (SELECT DISTINCT seq, event_time, price FROM listing_events WHERE op = 'upsert' AND price IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month, avg(price) AS avg_price, count(*) AS n_prices FROM u GROUP BY 1)
SELECT *, 100 * (avg_price / lag(avg_price) OVER (ORDER BY month) - 1) AS pct_change FROM m
