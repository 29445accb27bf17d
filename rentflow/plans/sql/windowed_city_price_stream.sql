-- Mean upsert price per city key and UTC day of event time.
WITH u AS (SELECT DISTINCT seq, event_time AT TIME ZONE 'UTC' AS et, city, price FROM listing_events WHERE op = 'upsert' AND price IS NOT NULL),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, date_trunc('day', et) AS window_start, price FROM u)
SELECT city, window_start, window_start + INTERVAL 1 DAY AS window_end, avg(price) AS avg_price, count(*) AS n_prices
FROM k WHERE city IS NOT NULL GROUP BY city, window_start
