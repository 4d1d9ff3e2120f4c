SELECT line, line_order, rank, sku, ean, name, units_per_box, ref_stock FROM line_rows
