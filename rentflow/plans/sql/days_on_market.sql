-- First upsert per listing and the first delete at or after it.
WITH e AS (SELECT DISTINCT seq, listing_id, op, event_time FROM listing_events),
f AS (SELECT listing_id, min(event_time) AS first_listed FROM e WHERE op = 'upsert' GROUP BY 1),
r AS (SELECT f.listing_id, min(e.event_time) AS removed_at FROM f JOIN e ON e.listing_id = f.listing_id
      WHERE e.op = 'delete' AND e.event_time >= f.first_listed GROUP BY 1)
SELECT f.listing_id, first_listed, removed_at, (epoch_us(removed_at) - epoch_us(first_listed)) / 86400000000.0 AS days
FROM f LEFT JOIN r USING (listing_id)
