-- Listings whose last event is an upsert, per city of that upsert.
WITH last AS (
    SELECT arg_max(struct_pack(op := op, city := city, price := price), (event_time, seq)) AS e FROM listing_events GROUP BY listing_id
),
homes AS (
    SELECT nullif(lower(regexp_replace(e.city, '^\s+|\s+$', '', 'g')), '') AS city, CASE WHEN isfinite(e.price) THEN e.price END AS price
    FROM last WHERE e.op = 'upsert'
)
SELECT city, count(*) AS n_active, count(price) AS n_priced, avg(price) AS avg_price FROM homes WHERE city IS NOT NULL GROUP BY city
