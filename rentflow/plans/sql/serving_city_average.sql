-- Mean good narrow price per city over all narrow lines plus the housing topic's messages.
WITH l AS (SELECT file_name, line_no, value, CASE WHEN regexp_matches(value, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM price_lines),
c AS (SELECT *, CASE WHEN f[1] = 'id' THEN 'header' WHEN len(f) < 3 THEN 'too_few_fields'
                     WHEN NOT coalesce(regexp_matches(f[2], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$'), false) THEN 'bad_price'
                     ELSE 'good' END AS kind FROM l),
g AS (SELECT file_name, line_no, f[1] AS id, CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS price, f[3] AS city FROM c WHERE kind = 'good'),
ml AS (SELECT CASE WHEN regexp_matches(value, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM feed_messages WHERE topic = 'housing'),
mg AS (SELECT CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS price, f[3] AS city FROM ml
       WHERE coalesce(f[1] <> 'id', true) AND len(f) >= 3 AND regexp_matches(f[2], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')),
u AS (SELECT city, price FROM g UNION ALL SELECT city, price FROM mg)
SELECT city, avg(price) AS avg_price, count(*) AS n_prices FROM u GROUP BY city
