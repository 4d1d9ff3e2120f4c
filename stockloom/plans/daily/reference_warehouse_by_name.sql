WITH choices AS (
    SELECT report_ts, min(warehouse) FILTER (upper(warehouse) LIKE '%VES%') AS warehouse
    FROM readings GROUP BY report_ts
)
SELECT report_ts, sku, warehouse, coalesce(available, 0) AS ref_stock
FROM (SELECT DISTINCT report_ts, sku FROM readings)
JOIN choices USING (report_ts)
LEFT JOIN readings USING (report_ts, sku, warehouse)
