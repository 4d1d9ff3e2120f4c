SELECT sku, name, line, ean, ean_14, price, unit_kg, sort_order, units_per_box, in_general, in_special,
       ref_stock, stock_prev_run, stock_1d, stock_7d
FROM today
