-- Messages whose key is null or differs from the text before the first comma of the value.
SELECT topic, partition, "offset", key, split_part(value, ',', 1) AS expected_key FROM feed_messages
WHERE key IS NULL OR key <> split_part(value, ',', 1)
