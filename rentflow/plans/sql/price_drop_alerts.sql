-- Upserts whose price is more than 10% below the listing's preceding upsert price.
WITH u AS (SELECT DISTINCT seq, listing_id, event_time, price FROM listing_events WHERE op = 'upsert'),
l AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY event_time, seq) AS old_price FROM u)
SELECT listing_id, seq, event_time, old_price, price AS new_price, (old_price - price) / old_price AS drop_share
FROM l WHERE old_price > 0 AND price IS NOT NULL AND (old_price - price) / old_price > 0.10
