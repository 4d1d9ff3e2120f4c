SELECT sku, sort_order, units_per_box FROM today
