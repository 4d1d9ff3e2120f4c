SELECT report_date AS snapshot_date, sku, report_ts, ref_stock AS stock
FROM stock_per_report
QUALIFY rank() OVER (PARTITION BY report_date ORDER BY landed_ts, report_ts) = 1
