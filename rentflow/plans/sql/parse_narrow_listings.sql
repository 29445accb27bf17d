-- id, price and city of good narrow lines.
WITH l AS (SELECT file_name, line_no, value, CASE WHEN regexp_matches(value, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM price_lines),
c AS (SELECT *, CASE WHEN f[1] = 'id' THEN 'header' WHEN len(f) < 3 THEN 'too_few_fields'
                     WHEN NOT coalesce(regexp_matches(f[2], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$'), false) THEN 'bad_price'
                     ELSE 'good' END AS kind FROM l),
g AS (SELECT file_name, line_no, f[1] AS id, CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS price, f[3] AS city FROM c WHERE kind = 'good')
SELECT * FROM g
