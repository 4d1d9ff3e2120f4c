-- Sums of whole numbers are exact, so only the last division can lose precision.
WITH sums AS (
    SELECT sku, count(*) AS n, n * sum(x * y) - sum(x) * sum(y) AS xy,
           n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(y * y) - sum(y) * sum(y) AS yy
    FROM (SELECT sku, snapshot_date - DATE '2000-01-01' AS x, stock::HUGEINT AS y FROM points)
    GROUP BY sku
)
SELECT sku, n::INTEGER AS points, xy::DOUBLE / xx::DOUBLE AS slope,
       xy::DOUBLE * xy::DOUBLE / (xx::DOUBLE * nullif(yy, 0)::DOUBLE) AS r_squared
FROM sums WHERE n >= 7
