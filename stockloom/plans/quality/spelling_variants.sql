SELECT field, value, row_count,
       first_value(value) OVER alike AS usual,
       first_value(row_count) OVER alike AS usual_row_count
FROM (
    SELECT field, value, count(*) AS row_count,
           ltrim(
               regexp_replace(translate(lower(value), 'áéíóúüñ', 'aeiouun'), '[\p{Mn} ._-]', '', 'g'),
               '0'
           ) AS skeleton
    FROM (
        SELECT 'sku' AS field, sku AS value FROM products
        UNION ALL SELECT 'sku', sku FROM catalog_rows
        UNION ALL SELECT 'line', line FROM products
        UNION ALL SELECT 'warehouse', warehouse FROM readings
    )
    GROUP BY field, value
)
WHERE skeleton <> ''
WINDOW alike AS (PARTITION BY field, skeleton ORDER BY row_count DESC, value)
QUALIFY value <> usual
