WITH days AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date DESC) AS age
    FROM points GROUP BY snapshot_date
)
SELECT c.sku, d.snapshot_date, c.stock AS baseline, p.stock AS actual
FROM (FROM points JOIN days USING (snapshot_date) WHERE age = 8) c
JOIN days d ON d.age < 8
LEFT JOIN points p ON p.sku = c.sku AND p.snapshot_date = d.snapshot_date
