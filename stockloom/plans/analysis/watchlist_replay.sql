SELECT report_ts, s.sku, ref_stock, coalesce(stock, 0) AS stock_1d, stock IS NOT NULL AS has_1d,
       ref_stock - stock_1d AS delta_1d
FROM stock_per_report s
LEFT JOIN points p ON p.sku = s.sku AND p.snapshot_date = s.report_date - 1
WHERE s.sku IN (FROM special_codes)
