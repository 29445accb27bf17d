-- Tile numbers are computed anew at every zoom level.
WITH used AS (
    SELECT DISTINCT listing_id, price, lat, lon FROM listing_snapshots
    WHERE snapshot_date = DATE '2025-06-30' AND isfinite(price) AND lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180
)
SELECT CAST(z AS INT) AS zoom, CAST(floor(pow(2, z) * (lon + 180) / 360) AS INT) AS x,
    CAST(floor(pow(2, z) * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2) AS INT) AS y,
    count(*) AS n_listings, quantile_cont(price, 0.5) AS median_price
FROM used, range(4, 13) AS zooms(z)
GROUP BY ALL
