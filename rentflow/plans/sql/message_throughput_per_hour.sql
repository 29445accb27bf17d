-- Messages and distinct non-null keys per topic and UTC hour of publication.
SELECT topic, date_trunc('hour', published_at AT TIME ZONE 'UTC') AS window_start, count(*) AS n_messages, count(DISTINCT key) AS n_keys
FROM feed_messages GROUP BY 1, 2
