WITH days AS (
    SELECT sku, unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
               AS as_of_date
    FROM points GROUP BY sku
)
SELECT d.sku, as_of_date, stock, snapshot_date AS source_date,
       (as_of_date - snapshot_date)::INTEGER AS age_days
FROM days d ASOF JOIN points p ON p.sku = d.sku AND as_of_date >= snapshot_date
