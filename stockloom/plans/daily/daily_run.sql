WITH store AS (
    FROM points UNION ALL FROM new_snapshot
), written AS (
    SELECT 'consolidated' AS output_name, ref_stock FROM today
    UNION ALL
    SELECT 'snapshot', stock FROM store WHERE snapshot_date = (SELECT run_date FROM latest)
    UNION ALL
    SELECT 'trend_report', coalesce(trunc(max(stock) FILTER (snapshot_date = run_date))::BIGINT, 0)
    FROM listed_history, latest GROUP BY sku
    UNION ALL
    SELECT 'line_report', ref_stock FROM line_rows
    UNION ALL
    SELECT 'watchlist_report', coalesce(ref_stock, 0)
    FROM catalog_rows LEFT JOIN today USING (sku) WHERE source = 'special'
    UNION ALL
    SELECT 'search_feed', ref_stock FROM today WHERE on_active_line
    UNION ALL
    SELECT 'nested_feed', ref_stock FROM feed_products
    WHERE NOT EXISTS (FROM feed_products WHERE name IS NULL OR line IS NULL)
)
SELECT output_name, count(ref_stock) AS row_count, coalesce(sum(ref_stock), 0)::BIGINT AS stock_sum
FROM (
    SELECT unnest(['consolidated', 'snapshot', 'trend_report', 'line_report', 'watchlist_report',
                   'search_feed', 'nested_feed']) AS output_name
)
LEFT JOIN (FROM written WHERE EXISTS (FROM lines) AND EXISTS (FROM reports)) USING (output_name)
GROUP BY output_name
