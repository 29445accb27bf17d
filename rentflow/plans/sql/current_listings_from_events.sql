-- Latest state of every listing whose last event by (event_time, seq) is an upsert.
WITH e AS (SELECT DISTINCT seq, listing_id, op, event_time, city, state, price, sqfeet, beds, baths, housing_type FROM listing_events),
r AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY event_time DESC, seq DESC) AS rn FROM e)
SELECT listing_id, city, state, price, sqfeet, beds, baths, housing_type, event_time AS last_event_time, seq AS last_seq
FROM r WHERE rn = 1 AND op = 'upsert'
