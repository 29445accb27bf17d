-- Mean good narrow price per exact city over the housing topic's messages.
WITH ml AS (SELECT CASE WHEN regexp_matches(value, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
            FROM feed_messages WHERE topic = 'housing'),
mg AS (SELECT CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS price, f[3] AS city FROM ml
       WHERE coalesce(f[1] <> 'id', true) AND len(f) >= 3 AND regexp_matches(f[2], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$'))
SELECT city, avg(price) AS avg_price, count(*) AS n_prices FROM mg GROUP BY city
