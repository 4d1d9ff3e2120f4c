WITH earlier AS (
    SELECT * FROM readings
    WHERE report_ts = (SELECT report_ts FROM reports ORDER BY report_ts DESC LIMIT 1 OFFSET 1)
)
SELECT sku,
       coalesce(max(o.available) FILTER (warehouse = 'VES'), 0) AS old_ref_stock,
       coalesce(max(n.available) FILTER (warehouse = 'VES'), 0) AS ref_stock,
       list(warehouse ORDER BY warehouse) FILTER (
           coalesce(o.total, 0) <> coalesce(n.total, 0)
           OR coalesce(o.available, 0) <> coalesce(n.available, 0)
       ) AS changed_warehouses
FROM earlier o FULL JOIN latest_readings n USING (sku, warehouse)
WHERE sku IN (SELECT sku FROM feed_products)
GROUP BY sku
HAVING len(changed_warehouses) > 0
