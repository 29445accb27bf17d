-- Housing means after upserting the narrow-line mean of every city: written keys take the new mean.
WITH l AS (SELECT file_name, line_no, value, CASE WHEN regexp_matches(value, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM price_lines),
c AS (SELECT *, CASE WHEN f[1] = 'id' THEN 'header' WHEN len(f) < 3 THEN 'too_few_fields'
                     WHEN NOT coalesce(regexp_matches(f[2], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$'), false) THEN 'bad_price'
                     ELSE 'good' END AS kind FROM l),
g AS (SELECT file_name, line_no, f[1] AS id, CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS price, f[3] AS city FROM c WHERE kind = 'good'),
m AS (SELECT city AS row_key, avg(price) AS avg_price FROM g GROUP BY city),
h AS (SELECT row_key, max({'v': version, 't': cf.avg_price}) FILTER (WHERE cf.avg_price IS NOT NULL) AS r FROM store_puts WHERE table_name = 'housing' GROUP BY row_key)
SELECT row_key, avg_price, true AS written FROM m
UNION ALL SELECT row_key, CAST(r.t AS DOUBLE), false FROM h WHERE r IS NOT NULL AND row_key NOT IN (SELECT row_key FROM m)
