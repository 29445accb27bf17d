-- Change monitor output per listing in seq order; a first 'new' is a publication, a later one a relist.
WITH e AS (SELECT DISTINCT seq, listing_id, op, event_time, price, city FROM listing_events),
p AS (SELECT *, max({'t': event_time, 's': seq}) OVER (PARTITION BY listing_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM e),
a AS (SELECT * FROM p WHERE newest IS NULL OR {'t': event_time, 's': seq} > newest),
l AS (SELECT *, lag(op) OVER w AS prev_op, lag(price) OVER w AS prev_price, lag(city) OVER w AS prev_city
      FROM a WINDOW w AS (PARTITION BY listing_id ORDER BY seq)),
c AS (SELECT listing_id, seq, event_time,
        CASE WHEN op = 'upsert' AND (prev_op IS NULL OR prev_op = 'delete') THEN 'new'
             WHEN op = 'upsert' AND price IS DISTINCT FROM prev_price THEN 'modified'
             WHEN op = 'delete' AND prev_op = 'upsert' THEN 'deleted' END AS change,
        CASE WHEN op = 'delete' THEN prev_city ELSE city END AS raw_city
      FROM l),
s AS (SELECT *,
        count(*) OVER w AS n_before,
        last_value(CASE WHEN change = 'new' THEN event_time END IGNORE NULLS) OVER w AS listed_at,
        last_value(CASE WHEN change = 'deleted' THEN event_time END IGNORE NULLS) OVER w AS removed_at
      FROM c WHERE change IS NOT NULL
      WINDOW w AS (PARTITION BY listing_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
k AS (SELECT NULLIF(lower(regexp_replace(raw_city, '^\s+|\s+$', '', 'g')), '') AS city,
             CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month, change,
             change = 'new' AND n_before > 0 AS relist,
             CASE WHEN change = 'deleted' THEN (epoch_us(event_time) - epoch_us(listed_at)) / 86400000000.0 END AS on_days,
             CASE WHEN change = 'new' AND n_before > 0 THEN (epoch_us(event_time) - epoch_us(removed_at)) / 86400000000.0 END AS off_days
      FROM s)
SELECT city, month,
       count(*) FILTER (WHERE change = 'new' AND NOT relist) AS n_published,
       count(*) FILTER (WHERE relist) AS n_relisted,
       count(*) FILTER (WHERE change = 'modified') AS n_modified,
       count(*) FILTER (WHERE change = 'deleted') AS n_removed,
       avg(on_days) AS avg_days_on_market,
       avg(off_days) AS avg_days_off_market
FROM k WHERE city IS NOT NULL GROUP BY 1, 2
