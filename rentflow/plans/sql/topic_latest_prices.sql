-- The good narrow line of each id that was published last on the two topics.
WITH lines AS (
    SELECT *, CASE WHEN regexp_matches(value, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
    FROM feed_messages
    WHERE topic IN ('housing', 'housing_rt')
),
good AS (
    SELECT * FROM lines
    WHERE f[1] NOT IN ('id', '') AND len(f) >= 3 AND regexp_matches(f[2], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
)
SELECT f[1] AS id, CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS price, f[3] AS city, published_at, topic, "partition", "offset"
FROM good
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY published_at DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
