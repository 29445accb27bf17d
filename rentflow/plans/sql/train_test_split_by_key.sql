-- 70/30 split by the first 8 hex digits of md5(listing_id text) mod 100.
SELECT DISTINCT listing_id,
       CASE WHEN ('0x' || substr(md5(CAST(listing_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS split
FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30'
