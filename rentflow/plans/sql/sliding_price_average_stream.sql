-- Mean upsert price per city key over 7-day windows starting at every UTC midnight.
WITH u AS (SELECT DISTINCT seq, event_time AT TIME ZONE 'UTC' AS et, city, price FROM listing_events WHERE op = 'upsert' AND price IS NOT NULL),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, et, price FROM u),
x AS (SELECT city, price, unnest(generate_series(date_trunc('day', et) - INTERVAL 6 DAY, date_trunc('day', et), INTERVAL 1 DAY)) AS window_start FROM k WHERE city IS NOT NULL)
SELECT city, window_start, avg(price) AS avg_price, count(*) AS n_prices FROM x GROUP BY city, window_start
