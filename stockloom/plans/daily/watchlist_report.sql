SELECT c.pos, c.sku, t.name, coalesce(t.units_per_box, 0) AS units_per_box,
       coalesce(t.stock_1d, 0) AS stock_1d, coalesce(t.stock_7d, 0) AS stock_7d, c.reason,
       coalesce(list({'warehouse': w.warehouse, 'available': coalesce(r.available, 0)}
                     ORDER BY w.warehouse) FILTER (w.warehouse IS NOT NULL), []) AS warehouses,
       coalesce(t.ref_stock - t.stock_1d, 0) AS delta_1d
FROM catalog_rows c
LEFT JOIN today t ON t.sku = c.sku
LEFT JOIN latest_warehouses w ON true
LEFT JOIN latest_readings r ON r.sku = t.sku AND r.warehouse = w.warehouse
WHERE c.source = 'special'
GROUP BY ALL
