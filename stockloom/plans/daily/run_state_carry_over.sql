SELECT report_ts, sku, ref_stock,
       coalesce(lag(ref_stock) OVER (PARTITION BY sku ORDER BY landed_ts, report_ts), stock, 0)
           AS stock_prev_run,
       ref_stock - stock_prev_run AS delta
FROM stock_per_report LEFT JOIN previous_points USING (sku)
WHERE report_date = (SELECT run_date FROM latest)
