-- Newest value of each cell per (table, row key) and the newest of those cells' versions.
WITH r AS (SELECT table_name, row_key,
  max({'v': version, 't': cf.name}) FILTER (WHERE cf.name IS NOT NULL) AS n,
  max({'v': version, 't': cf.price}) FILTER (WHERE cf.price IS NOT NULL) AS p,
  max({'v': version, 't': cf.avg_price}) FILTER (WHERE cf.avg_price IS NOT NULL) AS a
  FROM store_puts GROUP BY table_name, row_key)
SELECT table_name, row_key, n.t AS name, p.t AS price, a.t AS avg_price, greatest(n.v, p.v, a.v) AS version FROM r
WHERE n IS NOT NULL OR p IS NOT NULL OR a IS NOT NULL
