SELECT report_ts, pos, sku, warehouse, total, reserved, available
FROM keyed_rows JOIN (SELECT report_ts, pos FROM stock_rows) USING (report_ts, pos)
