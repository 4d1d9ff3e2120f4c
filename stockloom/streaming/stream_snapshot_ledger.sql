SELECT report_date AS snapshot_date, report_ts, landed_ts, row_count,
       first_value(report_ts) OVER (PARTITION BY report_date ORDER BY landed_ts, report_ts)
           AS snapshot_ts,
       CASE WHEN report_ts = snapshot_ts THEN 'saved'
            WHEN report_ts < snapshot_ts THEN 'overtaken'
            ELSE 'skipped' END AS outcome
FROM reports
JOIN (SELECT report_ts, count(*) AS row_count FROM stock_rows GROUP BY report_ts) USING (report_ts)
