-- Every distinct event with its UTC event date.
SELECT DISTINCT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM listing_events
