-- Mean good wide-line price per exact city text.
WITH l AS (SELECT file_name, line_no, value, CASE WHEN regexp_matches(value, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM listing_lines),
c AS (SELECT *, CASE WHEN f[1] = 'id' THEN 'header' WHEN len(f) < 21 THEN 'too_few_fields'
                     WHEN NOT coalesce(regexp_matches(f[5], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$'), false) THEN 'bad_price'
                     ELSE 'good' END AS kind FROM l),
g AS (SELECT file_name, line_no, f[1] AS id, CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE) AS price, f[21] AS city FROM c WHERE kind = 'good')
SELECT city, avg(price) AS avg_price FROM g GROUP BY city
