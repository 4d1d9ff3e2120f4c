SELECT DISTINCT sku, name FROM points LEFT JOIN products USING (sku)
