SELECT *, (row_number() OVER (PARTITION BY axis ORDER BY value))::INTEGER AS place
FROM (
    SELECT 'warehouse' AS axis, warehouse AS value FROM readings
    UNION
    SELECT 'snapshot_date', snapshot_date::VARCHAR FROM points
)
