-- Changes of the change monitor per UTC day and kind.
WITH e AS (SELECT DISTINCT seq, listing_id, op, event_time, price FROM listing_events),
p AS (SELECT *, max({'t': event_time, 's': seq}) OVER (PARTITION BY listing_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM e),
a AS (SELECT * FROM p WHERE newest IS NULL OR {'t': event_time, 's': seq} > newest),
l AS (SELECT *, lag(op) OVER w AS prev_op, lag(price) OVER w AS prev_price FROM a WINDOW w AS (PARTITION BY listing_id ORDER BY seq)),
c AS (SELECT event_time,
        CASE WHEN op = 'upsert' AND (prev_op IS NULL OR prev_op = 'delete') THEN 'new'
             WHEN op = 'upsert' AND price IS DISTINCT FROM prev_price THEN 'modified'
             WHEN op = 'delete' AND prev_op = 'upsert' THEN 'deleted' END AS change
      FROM l)
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, change, count(*) AS n_changes FROM c WHERE change IS NOT NULL GROUP BY 1, 2
