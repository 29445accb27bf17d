-- Distinct products row keys with at least one written cell.
SELECT count(DISTINCT row_key) AS n_rows FROM store_puts
WHERE table_name = 'products' AND (cf.name IS NOT NULL OR cf.price IS NOT NULL OR cf.avg_price IS NOT NULL)
