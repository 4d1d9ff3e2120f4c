WITH kept AS (
    SELECT * FROM points WHERE sku IN (FROM general_codes)
), axis AS (
    SELECT snapshot_date, lag(snapshot_date, 6) OVER (ORDER BY snapshot_date) AS base_date
    FROM kept GROUP BY snapshot_date
), compared AS (
    SELECT a.snapshot_date, a.base_date, c.sku, coalesce(n.stock, 0) - coalesce(b.stock, 0) AS change
    FROM (SELECT sku, min(snapshot_date) AS since FROM kept GROUP BY sku) c
    JOIN axis a ON a.snapshot_date >= c.since AND a.base_date IS NOT NULL
    LEFT JOIN kept n ON n.sku = c.sku AND n.snapshot_date = a.snapshot_date
    LEFT JOIN kept b ON b.sku = c.sku AND b.snapshot_date = a.base_date
)
SELECT snapshot_date, coalesce(line, '') AS line, base_date, count(*) FILTER (change > 0) AS rising,
       count(*) FILTER (change < 0) AS falling, count(*) FILTER (change = 0) AS steady
FROM compared LEFT JOIN products USING (sku)
GROUP BY ALL
