-- Validity of every distinct event with the first failing rule.
WITH e AS (SELECT DISTINCT seq, listing_id, op, city, price, sqfeet FROM listing_events),
r AS (SELECT seq, listing_id,
        CASE WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op'
             WHEN op = 'upsert' AND (city IS NULL OR regexp_replace(city, '^\s+|\s+$', '', 'g') = '') THEN 'missing_city'
             WHEN op = 'upsert' AND price IS NULL THEN 'missing_price'
             WHEN op = 'upsert' AND (isnan(price) OR price <= 0) THEN 'bad_price'
             WHEN op = 'upsert' AND sqfeet IS NOT NULL AND sqfeet <= 0 THEN 'bad_sqfeet' END AS reason
      FROM e)
SELECT seq, listing_id, reason IS NULL AS valid, reason FROM r
