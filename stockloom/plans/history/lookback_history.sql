SELECT p.snapshot_date, p.sku, p.stock, coalesce(d1.stock, 0) AS stock_1d,
       coalesce(d7.stock, 0) AS stock_7d, p.stock - stock_1d AS delta_1d
FROM points p
LEFT JOIN points d1 ON d1.sku = p.sku AND d1.snapshot_date = p.snapshot_date - 1
LEFT JOIN points d7 ON d7.sku = p.sku AND d7.snapshot_date = p.snapshot_date - 7
