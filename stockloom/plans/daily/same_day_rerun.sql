SELECT sku, report_date AS snapshot_date,
       first(ref_stock ORDER BY landed_ts, report_ts) AS snapshot_stock,
       last(ref_stock ORDER BY landed_ts, report_ts) AS ref_stock
FROM stock_per_report
WHERE report_date = (SELECT run_date FROM latest)
GROUP BY sku, report_date
