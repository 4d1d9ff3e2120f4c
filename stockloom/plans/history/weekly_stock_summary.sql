SELECT sku, date_trunc('week', snapshot_date)::DATE AS week_start, count(*)::INTEGER AS days_seen,
       first(stock ORDER BY snapshot_date) AS opening, last(stock ORDER BY snapshot_date) AS closing,
       min(stock) AS lowest, max(stock) AS highest, avg(stock) AS mean_stock
FROM points GROUP BY ALL
