WITH drops AS (
    SELECT sku, snapshot_date, -move AS drop_units
    FROM moves WHERE move < 0 AND date_before = snapshot_date - 1
)
SELECT sku, snapshot_date, drop_units, median_drop
FROM drops
JOIN (
    SELECT sku, median(drop_units::DOUBLE) AS median_drop FROM drops GROUP BY sku HAVING count(*) >= 7
) USING (sku)
WHERE drop_units >= 5 * median_drop
