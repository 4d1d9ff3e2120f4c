SELECT (DATE '2024-03-15' - snapshot_date)::INTEGER AS days_back, sku, snapshot_date, stock
FROM points WHERE days_back IN (1, 7)
