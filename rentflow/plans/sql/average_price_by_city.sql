-- Mean and count of non-null prices per exact city text in the 2025-06-30 snapshot.
WITH s AS (SELECT DISTINCT listing_id, city, price FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30')
SELECT city, avg(price) AS avg_price, count(price) AS n_prices FROM s GROUP BY city
