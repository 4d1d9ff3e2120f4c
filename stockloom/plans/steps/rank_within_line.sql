SELECT l.line, sort_order, sku, rank FROM line_rows l JOIN today USING (sku)
