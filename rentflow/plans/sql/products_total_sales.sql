-- Sum of the numeric newest price cells of products, as a number and with two decimals.
WITH r AS (SELECT row_key, max({'v': version, 't': cf.price}) FILTER (WHERE cf.price IS NOT NULL) AS p
           FROM store_puts WHERE table_name = 'products' GROUP BY row_key),
v AS (SELECT p.t AS t, regexp_matches(p.t, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') AS ok FROM r WHERE p IS NOT NULL),
s AS (SELECT sum(TRY_CAST(regexp_replace(t, '^\s+|\s+$', '', 'g') AS DOUBLE)) FILTER (WHERE ok) AS total,
             count(*) FILTER (WHERE ok) AS n_values, count(*) FILTER (WHERE NOT ok) AS n_bad FROM v)
SELECT total, printf('%.2f', total) AS total_text, n_values, n_bad FROM s
