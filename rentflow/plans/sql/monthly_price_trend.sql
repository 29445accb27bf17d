-- Mean upsert price per city key and UTC month, with the change from the previous month with data.
WITH u AS (SELECT DISTINCT seq, event_time, city, price FROM listing_events WHERE op = 'upsert' AND price IS NOT NULL),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city,
             CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month, price FROM u),
m AS (SELECT city, month, avg(price) AS avg_price, count(*) AS n_prices FROM k WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT *, avg_price - lag(avg_price) OVER (PARTITION BY city ORDER BY month) AS change FROM m
