SELECT coalesce(line, '') AS line, warehouse, list(available ORDER BY available) AS available
FROM readings JOIN products USING (sku) GROUP BY ALL
