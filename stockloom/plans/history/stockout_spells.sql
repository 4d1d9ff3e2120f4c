WITH runs AS (
    SELECT *, lead(snapshot_date) OVER by_date AS next_date,
           row_number() OVER by_date
               - row_number() OVER (PARTITION BY sku, stock <= 0 ORDER BY snapshot_date) AS run
    FROM points
    WINDOW by_date AS (PARTITION BY sku ORDER BY snapshot_date)
)
SELECT sku, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       count(*)::INTEGER AS points, (end_date - start_date + 1)::INTEGER AS duration_days,
       if(count(next_date) = count(*), max(next_date), NULL) AS restocked_date
FROM runs WHERE stock <= 0 GROUP BY sku, run
