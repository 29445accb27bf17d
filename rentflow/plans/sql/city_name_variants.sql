-- City keys with more than one raw spelling in the change feed.
WITH e AS (SELECT DISTINCT seq, city FROM listing_events WHERE city IS NOT NULL),
k AS (SELECT NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city_key, city FROM e)
SELECT city_key, list_sort(list(DISTINCT city)) AS variants, CAST(count(DISTINCT city) AS INTEGER) AS n_variants, count(*) AS n_events
FROM k WHERE city_key IS NOT NULL GROUP BY city_key HAVING count(DISTINCT city) > 1
