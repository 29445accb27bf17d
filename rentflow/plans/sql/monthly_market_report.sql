-- The stock of each month is found anew from all events before the next month begins.
WITH months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) AS s(m)
),
stock AS (
    SELECT month, listing_id, arg_max(struct_pack(op := op, city := city, price := price), (event_time, seq)) AS e
    FROM months JOIN listing_events ON CAST(event_time AT TIME ZONE 'UTC' AS TIMESTAMP) < month + INTERVAL 1 MONTH
    GROUP BY month, listing_id
),
cities AS (
    SELECT month, lower(regexp_replace(e.city, '^\s+|\s+$', '', 'g')) AS city,
        count(*) AS n_active, count(e.price) AS n_priced, quantile_cont(e.price, 0.5) AS median_price
    FROM stock
    WHERE e.op = 'upsert'
    GROUP BY ALL
)
SELECT c.month, c.city, c.n_active, c.n_priced, c.median_price,
    c.median_price / nullif(m.median_price, 0) - 1 AS month_change,
    c.median_price / nullif(y.median_price, 0) - 1 AS year_change
FROM cities c
LEFT JOIN cities m ON m.city = c.city AND m.month = c.month - INTERVAL 1 MONTH
LEFT JOIN cities y ON y.city = c.city AND y.month = c.month - INTERVAL 1 YEAR
WHERE c.city <> ''
