SELECT report_ts, sku, warehouse, pos, total, reserved, available, source_rows
FROM readings
JOIN (SELECT report_ts, sku, warehouse, count(*) AS source_rows FROM keyed_rows GROUP BY ALL)
    USING (report_ts, sku, warehouse)
