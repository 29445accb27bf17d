-- Upserts of an absent listing that had been present; deleted_at is the delete right after its last upsert.
WITH e AS (SELECT DISTINCT seq, listing_id, op, event_time FROM listing_events WHERE op IN ('upsert', 'delete')),
n AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY event_time, seq) AS rn FROM e),
s AS (SELECT *, lag(op) OVER (PARTITION BY listing_id ORDER BY rn) AS prev_op,
             max(CASE WHEN op = 'upsert' THEN rn END) OVER (PARTITION BY listing_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_up
      FROM n)
SELECT s.listing_id, s.seq, d.event_time AS deleted_at, s.event_time AS relisted_at,
       (epoch_us(s.event_time) - epoch_us(d.event_time)) / 86400000000.0 AS days_off
FROM s JOIN n d ON d.listing_id = s.listing_id AND d.rn = s.last_up + 1
WHERE s.op = 'upsert' AND s.prev_op = 'delete' AND s.last_up IS NOT NULL
