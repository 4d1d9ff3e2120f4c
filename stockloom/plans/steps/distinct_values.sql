SELECT 'sku' AS field, sku AS value FROM catalog_rows
UNION
SELECT 'line', line FROM products WHERE line IS NOT NULL
UNION
SELECT 'warehouse', warehouse FROM readings
