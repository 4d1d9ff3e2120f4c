SELECT sku, list(DISTINCT keyword ORDER BY keyword) AS keywords
FROM (
    SELECT sku, unnest(@words(name) || [lower(sku), lower(ean), lower(ean_14)]) AS keyword
    FROM products
)
WHERE keyword <> '' GROUP BY sku
