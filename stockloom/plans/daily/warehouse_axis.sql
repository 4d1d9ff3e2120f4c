SELECT warehouse, (row_number() OVER (ORDER BY warehouse))::INTEGER AS axis_order,
       min(report_ts) AS first_report_ts, max(report_ts) AS last_report_ts,
       count(DISTINCT report_ts) AS reports, count(DISTINCT sku) AS codes
FROM readings GROUP BY warehouse
