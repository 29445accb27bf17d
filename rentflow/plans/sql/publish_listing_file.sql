-- Every narrow line as a message of topic housing, offsets in file and line order, keyed by its first field.
SELECT 'housing' AS topic, row_number() OVER (ORDER BY file_name, line_no) - 1 AS offset,
       split_part(value, ',', 1) AS key, value
FROM price_lines
