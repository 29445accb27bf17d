-- Each used message next to the last event of its listing at or before its publication.
WITH lines AS (
    SELECT *, CASE WHEN regexp_matches(value, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
    FROM feed_messages
    WHERE topic IN ('housing', 'housing_rt')
),
used AS (
    SELECT topic, "partition", "offset", CAST(f[1] AS BIGINT) AS listing_id, published_at,
        CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS message_price
    FROM lines
    WHERE len(f) >= 3 AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_matches(f[2], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
),
matched AS (
    SELECT u.*, e.op, e.price
    FROM used u LEFT JOIN listing_events e ON e.listing_id = u.listing_id AND e.event_time <= u.published_at
    QUALIFY row_number() OVER (PARTITION BY u.topic, u."partition", u."offset" ORDER BY e.event_time DESC NULLS LAST, e.seq DESC) = 1
)
SELECT topic, "partition", "offset", listing_id, published_at, message_price,
    CASE op WHEN 'upsert' THEN 'listed' WHEN 'delete' THEN 'removed' ELSE 'unknown' END AS status,
    CASE op WHEN 'upsert' THEN price END AS feed_price,
    message_price - CASE op WHEN 'upsert' THEN price END AS gap
FROM matched
