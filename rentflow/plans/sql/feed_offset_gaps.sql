-- Runs of missing offsets per topic partition.
WITH o AS (SELECT DISTINCT topic, partition, "offset" AS o FROM feed_messages),
n AS (SELECT *, lead(o) OVER (PARTITION BY topic, partition ORDER BY o) AS nx FROM o)
SELECT topic, partition, o + 1 AS gap_start, nx - 1 AS gap_end, nx - o - 1 AS n_missing FROM n WHERE nx > o + 1
