-- Stored housing means parsed, with their position in row-key byte order.
WITH r AS (SELECT row_key, max({'v': version, 't': cf.avg_price}) FILTER (WHERE cf.avg_price IS NOT NULL) AS a
           FROM store_puts WHERE table_name = 'housing' GROUP BY row_key)
SELECT 'Average Price by City' AS series, row_key AS city, CAST(a.t AS DOUBLE) AS avg_price,
       CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS position
FROM r WHERE a IS NOT NULL
