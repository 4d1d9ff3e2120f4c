SELECT sku, if(name IS NULL, ['name'], []) || if(line IS NULL, ['line'], []) AS null_fields
FROM feed_products
