-- Mean sqfeet, beds and baths per city key and month over non-null values, with month-over-month change.
WITH u AS (SELECT DISTINCT seq, event_time, city, sqfeet, beds, baths FROM listing_events WHERE op = 'upsert'),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city,
             CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month,
             CAST(sqfeet AS DOUBLE) AS sqfeet, CAST(beds AS DOUBLE) AS beds, CAST(baths AS DOUBLE) AS baths FROM u),
l AS (SELECT city, month, 'sqfeet' AS feature, sqfeet AS v FROM k UNION ALL SELECT city, month, 'beds', beds FROM k
      UNION ALL SELECT city, month, 'baths', baths FROM k),
m AS (SELECT city, month, feature, avg(v) AS avg_value, count(*) AS n_values FROM l WHERE city IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, avg_value - lag(avg_value) OVER (PARTITION BY city, feature ORDER BY month) AS change FROM m
