-- Per city key: new, deleted, modified listings and mean price change of continuing ones.
WITH o AS (SELECT DISTINCT listing_id, city, price, sqfeet, beds, baths, housing_type FROM listing_snapshots WHERE snapshot_date = DATE '2025-03-31'),
n AS (SELECT DISTINCT listing_id, city, price, sqfeet, beds, baths, housing_type FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
j AS (
  SELECT NULLIF(lower(regexp_replace(coalesce(n.city, o.city), '^\s+|\s+$', '', 'g')), '') AS city,
         CASE WHEN o.listing_id IS NULL THEN 'new' WHEN n.listing_id IS NULL THEN 'deleted'
              WHEN o.price IS DISTINCT FROM n.price OR o.sqfeet IS DISTINCT FROM n.sqfeet OR o.beds IS DISTINCT FROM n.beds
                OR o.baths IS DISTINCT FROM n.baths OR o.housing_type IS DISTINCT FROM n.housing_type THEN 'modified' END AS change,
         n.price - o.price AS delta
  FROM o FULL OUTER JOIN n ON o.listing_id = n.listing_id)
SELECT city, count(*) FILTER (WHERE change = 'new') AS n_new, count(*) FILTER (WHERE change = 'deleted') AS n_deleted,
       count(*) FILTER (WHERE change = 'modified') AS n_modified, avg(delta) AS avg_change
FROM j WHERE city IS NOT NULL GROUP BY city
