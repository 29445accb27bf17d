-- Listings and price statistics per trimmed upper-cased state (missing state is its own group).
WITH s AS (SELECT DISTINCT listing_id, state, price FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30')
SELECT NULLIF(upper(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') AS state, count(*) AS n_listings,
       count(price) AS n_prices, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM s GROUP BY 1
