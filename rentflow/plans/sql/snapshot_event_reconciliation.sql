-- Listings in only one of the 2025-06-30 snapshot and the feed state at the end of that day, or priced differently.
WITH s AS (SELECT DISTINCT listing_id, price FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'),
e AS (SELECT DISTINCT seq, listing_id, op, event_time, price FROM listing_events WHERE event_time < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY event_time DESC, seq DESC) AS rn FROM e),
f AS (SELECT listing_id, price FROM r WHERE rn = 1 AND op = 'upsert'),
j AS (SELECT coalesce(s.listing_id, f.listing_id) AS listing_id,
             CASE WHEN f.listing_id IS NULL THEN 'only_snapshot' WHEN s.listing_id IS NULL THEN 'only_events'
                  WHEN s.price IS DISTINCT FROM f.price THEN 'price_differs' END AS status,
             s.price AS snapshot_price, f.price AS event_price
      FROM s FULL OUTER JOIN f ON s.listing_id = f.listing_id)
SELECT * FROM j WHERE status IS NOT NULL
