-- New, deleted and modified listings between the 2025-03-31 and 2025-06-30 snapshots.
WITH o AS (SELECT DISTINCT listing_id, price, sqfeet, beds, baths, housing_type FROM listing_snapshots WHERE snapshot_date = DATE '2025-03-31'),
n AS (SELECT DISTINCT listing_id, price, sqfeet, beds, baths, housing_type FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
j AS (
  SELECT coalesce(o.listing_id, n.listing_id) AS listing_id,
         CASE WHEN o.listing_id IS NULL THEN 'new' WHEN n.listing_id IS NULL THEN 'deleted'
              WHEN o.price IS DISTINCT FROM n.price OR o.sqfeet IS DISTINCT FROM n.sqfeet OR o.beds IS DISTINCT FROM n.beds
                OR o.baths IS DISTINCT FROM n.baths OR o.housing_type IS DISTINCT FROM n.housing_type THEN 'modified' END AS change,
         o.price AS old_price, n.price AS new_price
  FROM o FULL OUTER JOIN n ON o.listing_id = n.listing_id)
SELECT * FROM j WHERE change IS NOT NULL
