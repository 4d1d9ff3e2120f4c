SELECT sku, name, line FROM today WHERE line_order = 1
