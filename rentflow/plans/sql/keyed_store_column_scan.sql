-- Newest non-null cf:price of every products key that has one.
WITH r AS (SELECT row_key, max({'v': version, 't': cf.price}) FILTER (WHERE cf.price IS NOT NULL) AS p
           FROM store_puts WHERE table_name = 'products' GROUP BY row_key)
SELECT row_key, p.t AS value FROM r WHERE p IS NOT NULL
