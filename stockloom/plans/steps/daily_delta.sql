SELECT sku, ref_stock, stock_1d, ref_stock - stock_1d AS delta_1d FROM today
