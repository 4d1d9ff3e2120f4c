WITH checked_days AS (
    SELECT report_date AS snapshot_date, report_ts FROM reports
    WHERE report_date IN (SELECT snapshot_date FROM points)
    QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY landed_ts, report_ts) = 1
)
SELECT snapshot_date, sku, report_ts, stock AS stored_stock, ref_stock AS expected_stock,
       CASE WHEN stock IS NULL THEN 'missing'
            WHEN ref_stock IS NULL THEN 'no_product'
            ELSE 'differs' END AS finding
FROM (FROM checked_days JOIN points USING (snapshot_date))
FULL JOIN (FROM checked_days JOIN stock_per_report USING (report_ts))
    USING (snapshot_date, report_ts, sku)
WHERE stock IS DISTINCT FROM ref_stock
