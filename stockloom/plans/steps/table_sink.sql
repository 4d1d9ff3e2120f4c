SELECT sku, ref_stock, stock_prev_run, stock_1d, stock_7d FROM today
