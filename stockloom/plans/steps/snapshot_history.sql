SELECT snapshot_date, sku, first(stock ORDER BY pos) AS stock, avg(stock) AS mean_stock
FROM entries GROUP BY ALL
