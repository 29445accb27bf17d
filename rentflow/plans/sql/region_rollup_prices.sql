-- Counts and mean price per (state, city), per state and overall.
WITH s AS (SELECT DISTINCT listing_id, state, city, price FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
k AS (SELECT NULLIF(upper(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') AS state,
             NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, price FROM s),
u AS (SELECT * FROM k WHERE state IS NOT NULL AND city IS NOT NULL)
SELECT 'city' AS level, state, city, count(price) AS n_prices, avg(price) AS avg_price FROM u GROUP BY state, city
UNION ALL SELECT 'state', state, NULL, count(price), avg(price) FROM u GROUP BY state
UNION ALL SELECT 'all', NULL, NULL, count(price), avg(price) FROM u
