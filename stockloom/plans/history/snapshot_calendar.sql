WITH stored AS (
    SELECT snapshot_date, count(*) AS codes, sum(stock) AS stock_sum,
           (row_number() OVER (ORDER BY snapshot_date))::INTEGER AS axis_order
    FROM points GROUP BY snapshot_date
), days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS day
    FROM points
)
SELECT day AS snapshot_date, coalesce(codes, 0) AS codes, coalesce(stock_sum, 0)::BIGINT AS stock_sum,
       axis_order,
       day - 1 IN (SELECT snapshot_date FROM stored) AS has_1d,
       day - 7 IN (SELECT snapshot_date FROM stored) AS has_7d
FROM days LEFT JOIN stored ON stored.snapshot_date = day
