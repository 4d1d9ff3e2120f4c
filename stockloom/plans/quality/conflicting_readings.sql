SELECT report_ts, sku, warehouse, count(*) AS source_rows,
       first(available ORDER BY pos) AS kept_available, min(available) AS min_available,
       max(available) AS max_available, sum(available)::BIGINT AS sum_available
FROM keyed_rows
GROUP BY ALL
HAVING count(DISTINCT available) > 1
