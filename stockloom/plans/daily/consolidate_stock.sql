SELECT sku, name, line, ean, ean_14, price, unit_kg, sort_order, units_per_box,
       ref_stock, stock_prev_run, stock_1d, stock_7d,
       coalesce(list({'warehouse': warehouse, 'total': coalesce(total, 0),
                      'reserved': coalesce(reserved, 0), 'available': coalesce(available, 0)}
                     ORDER BY warehouse) FILTER (warehouse IS NOT NULL), []) AS warehouses
FROM today
LEFT JOIN latest_warehouses ON true
LEFT JOIN latest_readings USING (sku, warehouse)
GROUP BY ALL
