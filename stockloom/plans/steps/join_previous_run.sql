SELECT sku, stock_prev_run FROM today
