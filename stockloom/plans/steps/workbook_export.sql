SELECT report, ceil(count(*) / 1048575)::BIGINT AS workbooks, count(*) AS data_rows
FROM (
    SELECT 'trend_report' AS report FROM trends
    UNION ALL
    SELECT 'watchlist_report' FROM catalog_rows WHERE source = 'special'
) GROUP BY report
