-- Listings outside [q1 - 1.5 IQR, q3 + 1.5 IQR] of their city (cities with at least 10 prices).
WITH s AS (SELECT DISTINCT listing_id, city, price FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
k AS (SELECT listing_id, NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, price FROM s),
p AS (SELECT * FROM k WHERE city IS NOT NULL AND price IS NOT NULL),
q AS (SELECT city, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM p GROUP BY city HAVING count(*) >= 10),
f AS (SELECT city, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT listing_id, p.city, price, low, high FROM p JOIN f USING (city) WHERE price < low OR price > high
