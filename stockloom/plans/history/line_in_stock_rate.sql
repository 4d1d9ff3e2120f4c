SELECT *, in_stock / products AS rate, sum(in_stock) OVER recent / sum(products) OVER recent AS rate_7d
FROM (
    SELECT line, snapshot_date, count(*) AS products, count(*) FILTER (stock > 0) AS in_stock
    FROM points JOIN line_rows USING (sku) GROUP BY ALL
)
WINDOW recent AS (PARTITION BY line ORDER BY snapshot_date RANGE INTERVAL 6 DAYS PRECEDING)
