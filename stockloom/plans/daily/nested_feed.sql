SELECT *, NOT bool_or(name IS NULL OR line IS NULL) OVER () AS published
FROM (
    SELECT sku, name, line, ean, ean_14, price, unit_kg, units_per_box, ref_stock,
           coalesce(list({'warehouse': warehouse, 'total': coalesce(total, 0),
                          'available': coalesce(available, 0)}
                         ORDER BY warehouse) FILTER (warehouse IS NOT NULL), []) AS warehouses
    FROM feed_products
    LEFT JOIN latest_warehouses ON true
    LEFT JOIN latest_readings USING (sku, warehouse)
    GROUP BY ALL
)
