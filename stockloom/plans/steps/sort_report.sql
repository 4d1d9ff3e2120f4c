SELECT row_number() OVER (ORDER BY line_order, sort_order, sku) AS place, line, sort_order, sku
FROM today WHERE in_general AND on_active_line
