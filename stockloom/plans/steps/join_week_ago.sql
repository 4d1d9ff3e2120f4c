SELECT sku, stock_7d FROM today
