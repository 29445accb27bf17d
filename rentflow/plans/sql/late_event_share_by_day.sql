-- Per UTC arrival day: events and those arriving more than an hour after they happened.
WITH e AS (SELECT DISTINCT seq, event_time, ingest_time FROM listing_events)
SELECT CAST(ingest_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE ingest_time - event_time > INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (WHERE ingest_time - event_time > INTERVAL 1 HOUR) / count(*) AS share
FROM e GROUP BY 1
