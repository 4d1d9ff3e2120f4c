SELECT 'stock' AS stage, count(*) AS rows_in,
       (SELECT count(DISTINCT sku) FROM latest_readings) AS rows_out
FROM stock_rows WHERE report_ts = (SELECT report_ts FROM latest)
UNION ALL
SELECT 'master', count(*), (SELECT count(*) FROM master_rows) FROM product_master
UNION ALL
SELECT 'general', count(*), (SELECT count(*) FROM catalog_rows WHERE source = 'general')
FROM general_catalog
UNION ALL
SELECT 'special', count(*), (SELECT count(*) FROM catalog_rows WHERE source = 'special')
FROM special_catalog
UNION ALL
SELECT 'catalog', (SELECT count(*) FROM general_catalog) + (SELECT count(*) FROM special_catalog),
       (SELECT count(*) FROM catalog_entries)
UNION ALL
SELECT 'lines', count(*), (SELECT count(*) FROM lines) FROM report_lines
UNION ALL
SELECT 'snapshots', count(*), (SELECT count(*) FROM points) FROM stock_snapshots
UNION ALL
SELECT 'previous', count(*), (SELECT count(*) FROM previous_points) FROM previous_stock
