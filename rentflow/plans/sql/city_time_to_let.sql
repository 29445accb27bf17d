-- Kaplan-Meier shares of listings still on offer, from every listing's time on the market.
WITH events AS (
    SELECT DISTINCT seq, listing_id, op, event_time, city FROM listing_events WHERE event_time < TIMESTAMPTZ '2025-07-01 00:00:00+00'
),
firsts AS (
    SELECT listing_id, min(event_time) AS first_listed,
        nullif(lower(regexp_replace(arg_min(struct_pack(c := city), (event_time, seq)).c, '^\s+|\s+$', '', 'g')), '') AS city
    FROM events WHERE op = 'upsert' GROUP BY listing_id
),
spells AS (
    SELECT f.listing_id, any_value(f.city) AS city, min(e.event_time) AS removed_at,
        (epoch_us(coalesce(min(e.event_time), TIMESTAMPTZ '2025-07-01 00:00:00+00')) - epoch_us(any_value(f.first_listed))) // 86400000000 AS t
    FROM firsts f LEFT JOIN events e ON e.listing_id = f.listing_id AND e.op = 'delete' AND e.event_time >= f.first_listed
    WHERE f.city IS NOT NULL
    GROUP BY f.listing_id
),
removals AS (
    SELECT city, t, count(*) AS removed FROM spells WHERE removed_at IS NOT NULL GROUP BY city, t
),
factors AS (
    SELECT r.city, r.t, 1 - any_value(r.removed) / count(*) AS factor
    FROM removals r JOIN spells s ON s.city = r.city AND s.t >= r.t
    GROUP BY r.city, r.t
),
shares AS (
    SELECT a.city, a.t, product(b.factor) AS share FROM factors a JOIN factors b ON b.city = a.city AND b.t <= a.t GROUP BY a.city, a.t
)
SELECT city, count(*) AS n_listings, count(removed_at) AS n_removed,
    coalesce((SELECT min(share) FROM shares h WHERE h.city = s.city AND h.t <= 30), 1) AS share_30,
    coalesce((SELECT min(share) FROM shares h WHERE h.city = s.city AND h.t <= 90), 1) AS share_90,
    (SELECT min(t) FROM shares h WHERE h.city = s.city AND share <= 0.5 + 1e-9) AS median_days
FROM spells s
GROUP BY city
