-- Each priced listing's percent rank within its city key.
WITH s AS (SELECT DISTINCT listing_id, city, price FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
k AS (SELECT listing_id, NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, price FROM s)
SELECT listing_id, city, price, percent_rank() OVER (PARTITION BY city ORDER BY price) AS percent_rank
FROM k WHERE city IS NOT NULL AND price IS NOT NULL
