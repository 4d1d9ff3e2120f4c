WITH heeded AS (
    SELECT report_ts FROM reports r
    WHERE NOT EXISTS (FROM reports n WHERE n.report_ts > r.report_ts AND n.landed_ts < r.landed_ts)
), levels AS (
    SELECT report_ts, sku, coalesce(available, 0) AS ref_stock,
           lag(ref_stock) OVER (PARTITION BY sku ORDER BY report_ts) AS previous_ref_stock
    FROM heeded JOIN special_codes ON true LEFT JOIN ref_readings USING (report_ts, sku)
)
SELECT report_ts, sku,
       CASE WHEN previous_ref_stock > 0 AND ref_stock <= 0 THEN 'sold_out'
            WHEN previous_ref_stock <= 0 AND ref_stock > 0 THEN 'restocked' END AS alert,
       previous_ref_stock, ref_stock
FROM levels WHERE alert IS NOT NULL
