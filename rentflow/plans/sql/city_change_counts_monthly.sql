-- Change monitor output per city key and UTC month; a deletion takes the city of the removed upsert.
WITH e AS (SELECT DISTINCT seq, listing_id, op, event_time, price, city FROM listing_events),
p AS (SELECT *, max({'t': event_time, 's': seq}) OVER (PARTITION BY listing_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM e),
a AS (SELECT * FROM p WHERE newest IS NULL OR {'t': event_time, 's': seq} > newest),
l AS (SELECT *, lag(op) OVER w AS prev_op, lag(price) OVER w AS prev_price, lag(city) OVER w AS prev_city
      FROM a WINDOW w AS (PARTITION BY listing_id ORDER BY seq)),
c AS (SELECT event_time,
        CASE WHEN op = 'upsert' AND (prev_op IS NULL OR prev_op = 'delete') THEN 'new'
             WHEN op = 'upsert' AND price IS DISTINCT FROM prev_price THEN 'modified'
             WHEN op = 'delete' AND prev_op = 'upsert' THEN 'deleted' END AS change,
        CASE WHEN op = 'delete' THEN prev_city ELSE city END AS raw_city
      FROM l),
k AS (SELECT NULLIF(lower(regexp_replace(raw_city, '^\s+|\s+$', '', 'g')), '') AS city,
             CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month, change FROM c WHERE change IS NOT NULL)
SELECT city, month, change, count(*) AS n_changes FROM k WHERE city IS NOT NULL GROUP BY 1, 2, 3
