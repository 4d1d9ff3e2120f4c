SELECT r.report_ts, r.landed_ts, raw_rows, distinct_rows, keyless_rows,
       coalesce(found, 0) AS readings, coalesce(with_junk, 0) AS junk_readings,
       coalesce(found, 0) - lag(coalesce(found, 0)) OVER (ORDER BY r.report_ts) AS readings_change,
       EXISTS (FROM reports n WHERE n.report_ts > r.report_ts AND n.landed_ts < r.landed_ts) AS is_late
FROM reports r
JOIN (SELECT report_ts, count(*) AS raw_rows FROM stock_rows GROUP BY ALL) USING (report_ts)
JOIN (
    SELECT report_ts, count(*) AS distinct_rows,
           count(*) FILTER (sku IS NULL OR warehouse IS NULL) AS keyless_rows
    FROM typed_rows GROUP BY ALL
) USING (report_ts)
LEFT JOIN (
    SELECT report_ts, count(*) AS found, count(*) FILTER (has_junk) AS with_junk
    FROM readings GROUP BY ALL
) USING (report_ts)
