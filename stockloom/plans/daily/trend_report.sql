SELECT sku, name, history, trend FROM trends LEFT JOIN products USING (sku)
