SELECT warehouse, 'day' AS period, report_ts::DATE AS period_start, count(DISTINCT sku) AS codes
FROM keyed_rows GROUP BY ALL
UNION ALL
SELECT warehouse, 'week', date_trunc('week', report_ts)::DATE, count(DISTINCT sku)
FROM keyed_rows GROUP BY ALL
UNION ALL
SELECT warehouse, 'all', min(report_ts)::DATE, count(DISTINCT sku) FROM keyed_rows GROUP BY ALL
