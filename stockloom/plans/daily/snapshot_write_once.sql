SELECT snapshot_date, sku, stock FROM points
UNION ALL
SELECT snapshot_date, sku, stock FROM new_snapshot
