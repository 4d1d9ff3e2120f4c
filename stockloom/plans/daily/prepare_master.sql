SELECT pos, sku, name, line, ean, ean_14, price, unit_kg FROM master_rows
