SELECT report_ts, sku,
       coalesce(max(available) FILTER (warehouse = 'VES'), 0) AS ref_stock,
       list({'warehouse': warehouse, 'total': coalesce(total, 0), 'reserved': coalesce(reserved, 0),
             'available': coalesce(available, 0)} ORDER BY warehouse) AS warehouses
FROM (SELECT DISTINCT report_ts, sku FROM readings)
JOIN (SELECT DISTINCT report_ts, warehouse FROM readings) USING (report_ts)
LEFT JOIN readings USING (report_ts, sku, warehouse)
GROUP BY report_ts, sku
