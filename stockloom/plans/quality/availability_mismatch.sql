SELECT report_ts, warehouse, count(*) AS readings, count(*) FILTER (NOT has_junk) AS checked,
       count(*) FILTER (NOT has_junk AND total - reserved <> available) AS mismatched,
       coalesce(sum(abs(total - reserved - available)) FILTER (NOT has_junk), 0)::BIGINT AS gap_units,
       count(*) FILTER (available < 0) AS oversold
FROM readings GROUP BY ALL
