-- Upserts whose price differs from the listing's preceding upsert (deletes skipped).
WITH u AS (SELECT DISTINCT seq, listing_id, event_time, price FROM listing_events WHERE op = 'upsert'),
l AS (SELECT *, lag(price) OVER w AS old_price, lag(seq) OVER w AS prev_seq FROM u WINDOW w AS (PARTITION BY listing_id ORDER BY event_time, seq))
SELECT listing_id, seq, event_time, old_price, price AS new_price FROM l
WHERE prev_seq IS NOT NULL AND price IS DISTINCT FROM old_price
