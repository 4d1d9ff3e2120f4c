SELECT sku, warehouse, report_ts, total, reserved, available FROM readings
QUALIFY row_number() OVER (PARTITION BY sku, warehouse ORDER BY report_ts DESC) = 1
