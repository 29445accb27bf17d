-- Per snapshot date and city key: age in days from posted_at to the end of the snapshot day (UTC).
WITH s AS (SELECT DISTINCT snapshot_date, listing_id, city, posted_at FROM listing_snapshots),
a AS (SELECT snapshot_date, NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city,
             ((date_diff('day', DATE '1970-01-01', snapshot_date) + 1) * 86400000000 - epoch_us(posted_at)) / 86400000000.0 AS age
      FROM s WHERE posted_at IS NOT NULL)
SELECT snapshot_date, city, count(*) AS n_listings, avg(age) AS avg_age_days, max(age) AS max_age_days,
       avg(CASE WHEN age > 90 THEN 1.0 ELSE 0.0 END) AS share_old
FROM a WHERE city IS NOT NULL GROUP BY 1, 2
