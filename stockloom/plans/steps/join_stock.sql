SELECT sku, ref_stock FROM today
