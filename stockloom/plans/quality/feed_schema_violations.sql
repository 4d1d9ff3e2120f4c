SELECT sku, field, sku IN (SELECT sku FROM feed_products) AS blocks_feed
FROM (
    SELECT sku, 'name' AS field FROM products WHERE name IS NULL
    UNION ALL
    SELECT sku, 'line' FROM products WHERE line IS NULL
)
