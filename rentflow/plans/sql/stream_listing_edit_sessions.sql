-- An event more than 24 hours after the listing's event before it begins a new session.
WITH events AS (
    SELECT DISTINCT seq, listing_id, op, event_time, price FROM listing_events
),
marked AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 24 HOUR, true) AS begins
    FROM events
    WINDOW w AS (PARTITION BY listing_id ORDER BY event_time, seq)
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY listing_id ORDER BY event_time, seq) AS session
    FROM marked
)
SELECT listing_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_events,
    (arg_min(struct_pack(p := price), (event_time, seq)) FILTER (op = 'upsert')).p AS first_price,
    (arg_max(struct_pack(p := price), (event_time, seq)) FILTER (op = 'upsert')).p AS last_price
FROM numbered
GROUP BY listing_id, session
