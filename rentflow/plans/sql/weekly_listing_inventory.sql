-- Active listings per city key at every Monday 00:00 UTC from 2024-01-08 to 2025-06-30.
WITH w AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2025-06-30', INTERVAL 7 DAY)) AS t),
e AS (SELECT DISTINCT seq, listing_id, op, event_time AT TIME ZONE 'UTC' AS et, city FROM listing_events),
r AS (SELECT w.t, e.*, row_number() OVER (PARTITION BY w.t, e.listing_id ORDER BY e.et DESC, e.seq DESC) AS rn
      FROM w JOIN e ON e.et < w.t),
a AS (SELECT t, NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city FROM r WHERE rn = 1 AND op = 'upsert')
SELECT t AS week_start, city, count(*) AS n_active FROM a WHERE city IS NOT NULL GROUP BY 1, 2
