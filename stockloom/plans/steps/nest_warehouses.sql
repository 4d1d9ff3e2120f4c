SELECT sku,
       list({'warehouse': warehouse, 'total': coalesce(total, 0), 'reserved': coalesce(reserved, 0),
             'available': coalesce(available, 0)} ORDER BY warehouse) AS warehouses
FROM (SELECT DISTINCT sku FROM latest_readings)
JOIN latest_warehouses ON true
LEFT JOIN latest_readings USING (sku, warehouse)
GROUP BY sku
