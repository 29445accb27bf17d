-- Housing means after the mean feed: per city the highest-seq non-null mean wins over stored cells.
WITH f AS (SELECT city AS row_key, max({'s': seq, 'a': avg_price}) AS r FROM mean_feed WHERE avg_price IS NOT NULL GROUP BY city),
h AS (SELECT row_key, max({'v': version, 't': cf.avg_price}) FILTER (WHERE cf.avg_price IS NOT NULL) AS a
      FROM store_puts WHERE table_name = 'housing' GROUP BY row_key)
SELECT row_key, r.a AS avg_price, true AS from_stream FROM f
UNION ALL SELECT row_key, CAST(a.t AS DOUBLE), false FROM h WHERE a IS NOT NULL AND row_key NOT IN (SELECT row_key FROM f)
