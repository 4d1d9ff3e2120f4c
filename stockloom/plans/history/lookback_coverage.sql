SELECT run_date, lookback, wanted AS snapshot_date,
       max(p.snapshot_date) AS nearest_date,
       count(*) FILTER (p.snapshot_date = wanted) AS products
FROM (
    SELECT report_date AS run_date, 'stock_1d' AS lookback, report_date - 1 AS wanted FROM reports
    UNION
    SELECT report_date, 'stock_7d', report_date - 7 FROM reports
)
LEFT JOIN (FROM points WHERE sku IN (SELECT sku FROM products)) p ON p.snapshot_date <= wanted
GROUP BY run_date, lookback, wanted
