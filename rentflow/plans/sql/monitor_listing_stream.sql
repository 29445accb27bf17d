-- Every housing message's value as a fully quoted CSV record.
WITH m AS (SELECT topic, partition, "offset",
  CASE WHEN regexp_matches(value, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM feed_messages WHERE topic = 'housing')
SELECT topic, partition, "offset", array_to_string(list_transform(f, lambda x: '"' || replace(x, '"', '""') || '"'), ',') AS record FROM m
