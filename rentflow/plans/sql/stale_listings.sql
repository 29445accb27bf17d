-- Listings whose last event before 2025-07-01 UTC is an upsert more than 30 days earlier.
WITH e AS (SELECT DISTINCT seq, listing_id, op, event_time FROM listing_events WHERE event_time < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY event_time DESC, seq DESC) AS rn FROM e),
l AS (SELECT listing_id, event_time AS last_event_time,
             (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(event_time)) / 86400000000.0 AS days_idle
      FROM r WHERE rn = 1 AND op = 'upsert')
SELECT * FROM l WHERE days_idle > 30
