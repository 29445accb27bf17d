-- Change monitor semantics: per listing in seq order, only events newer by (event_time, seq) than all
-- earlier ones apply; a modified upsert (previous applied upsert/delete op is an upsert, price differs)
-- that cuts a positive price by more than 10% of it is an alert.
WITH e AS (SELECT DISTINCT seq, listing_id, op, event_time, price FROM listing_events),
p AS (SELECT *, max({'t': event_time, 's': seq}) OVER (PARTITION BY listing_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM e),
a AS (SELECT * FROM p WHERE (newest IS NULL OR {'t': event_time, 's': seq} > newest) AND op IN ('upsert', 'delete')),
l AS (SELECT *, lag(op) OVER w AS prev_op, lag(price) OVER w AS prev_price FROM a WINDOW w AS (PARTITION BY listing_id ORDER BY seq)),
m AS (SELECT listing_id, seq, event_time, prev_price AS old_price, price AS new_price FROM l
      WHERE op = 'upsert' AND prev_op = 'upsert' AND price IS DISTINCT FROM prev_price)
SELECT listing_id, seq, event_time, old_price, new_price, (old_price - new_price) / old_price AS drop_share
FROM m WHERE old_price > 0 AND new_price IS NOT NULL AND (old_price - new_price) / old_price > 0.10
