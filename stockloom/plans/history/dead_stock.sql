SELECT sku, stock, idle_since, (snapshot_date - idle_since)::INTEGER AS idle_days,
       stock * price AS stock_value
FROM (FROM points WHERE snapshot_date = (SELECT max(snapshot_date) FROM points))
JOIN products USING (sku)
JOIN (
    SELECT sku, max(snapshot_date) FILTER (move < 0 OR move IS NULL) AS idle_since
    FROM moves GROUP BY sku
) USING (sku)
WHERE stock > 0 AND idle_days >= 28
