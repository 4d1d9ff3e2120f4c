WITH days AS (
    SELECT report_date, min(report_ts) AS opening, max(report_ts) AS closing
    FROM reports GROUP BY report_date HAVING count(*) > 1
), drifts AS (
    SELECT report_date, warehouse, sku, sum(if(report_ts = closing, available, -available)) AS drift
    FROM readings JOIN days ON report_ts IN (opening, closing)
    GROUP BY ALL
)
SELECT report_date, warehouse, count(*) AS codes, count(*) FILTER (drift <> 0) AS changed_codes,
       coalesce(sum(drift) FILTER (drift > 0), 0)::BIGINT AS units_gained,
       coalesce(sum(-drift) FILTER (drift < 0), 0)::BIGINT AS units_lost
FROM drifts GROUP BY ALL
