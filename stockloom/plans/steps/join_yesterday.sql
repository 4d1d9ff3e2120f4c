SELECT sku, stock_1d FROM today
