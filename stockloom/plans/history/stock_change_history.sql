WITH numbered AS (
    SELECT report_ts, row_number() OVER by_time AS report_no, lead(report_ts) OVER by_time AS next_ts
    FROM reports
    WINDOW by_time AS (ORDER BY report_ts)
), runs AS (
    SELECT *, report_no - row_number() OVER (
        PARTITION BY sku, warehouse, total, reserved, available ORDER BY report_no
    ) AS run
    FROM readings JOIN numbered USING (report_ts)
)
SELECT sku, warehouse, min(report_ts) AS valid_from,
       if(count(next_ts) = count(*), max(next_ts), NULL) AS valid_to, total, reserved, available
FROM runs GROUP BY sku, warehouse, total, reserved, available, run
