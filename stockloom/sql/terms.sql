-- The terms that all jobs share. A quantity is null where the raw text is junk.
WITH typed_rows AS (
    SELECT report_ts, pos, landed_ts, item_name,
           @code(sku) AS sku,
           nullif(@strip(warehouse), '') AS warehouse,
           trunc(@number(total))::BIGINT AS total,
           trunc(@number(reserved))::BIGINT AS reserved,
           trunc(@number(available))::BIGINT AS available
    FROM (SELECT DISTINCT * FROM stock_rows)
), keyed_rows AS (
    SELECT report_ts, pos, item_name, sku, warehouse,
           total IS NULL OR reserved IS NULL OR available IS NULL AS has_junk,
           coalesce(total, 0) AS total,
           coalesce(reserved, 0) AS reserved,
           coalesce(available, 0) AS available
    FROM typed_rows
    WHERE sku IS NOT NULL AND warehouse IS NOT NULL
), readings AS (
    SELECT * FROM keyed_rows
    QUALIFY row_number() OVER (PARTITION BY report_ts, sku, warehouse ORDER BY pos) = 1
), reports AS (
    SELECT report_ts, report_ts::DATE AS report_date, min(landed_ts) AS landed_ts
    FROM stock_rows GROUP BY report_ts
), latest AS (
    SELECT max(report_ts) AS report_ts, max(report_ts)::DATE AS run_date FROM stock_rows
), latest_readings AS (
    SELECT * FROM readings WHERE report_ts = (SELECT report_ts FROM latest)
), latest_warehouses AS (
    SELECT DISTINCT warehouse FROM latest_readings
), ref_readings AS (
    SELECT report_ts, sku, available FROM readings WHERE warehouse = 'VES'
), master_rows AS (
    SELECT * FROM (
        SELECT pos, @code(sku) AS sku, name, @strip(line) AS line,
               @barcode(ean) AS ean, @barcode(ean_14) AS ean_14,
               coalesce(@number(price), 0) AS price, coalesce(@number(unit_kg), 0) AS unit_kg,
               coalesce(@strip(inactive) = '1', false) AS inactive,
               coalesce(@strip(discontinued) = '1', false) AS discontinued
        FROM product_master
    ) WHERE sku IS NOT NULL
), products AS (
    SELECT * FROM master_rows QUALIFY row_number() OVER (PARTITION BY sku ORDER BY pos) = 1
), catalog_rows AS (
    SELECT * FROM (
        SELECT source, pos, @code(sku) AS sku,
               coalesce(trunc(@number(sort_order))::BIGINT, 0) AS sort_order,
               coalesce(trunc(@number(units_per_box))::BIGINT, 1) AS units_per_box,
               reason
        FROM (
            SELECT 'general' AS source, pos, sku, sort_order, units_per_box, NULL AS reason
            FROM general_catalog
            UNION ALL
            SELECT 'special', pos, sku, sort_order, units_per_box, reason FROM special_catalog
        )
    ) WHERE sku IS NOT NULL
), general_codes AS (
    SELECT DISTINCT sku FROM catalog_rows WHERE source = 'general'
), special_codes AS (
    SELECT DISTINCT sku FROM catalog_rows WHERE source = 'special'
), catalog_entries AS (
    SELECT sku, sort_order, units_per_box FROM catalog_rows
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY source, pos) = 1
), lines AS (
    SELECT line, (row_number() OVER (ORDER BY min(pos)))::INTEGER AS line_order
    FROM (SELECT pos, @strip(line) AS line FROM report_lines)
    WHERE line NOT IN ('', 'ESPECIALES')
    GROUP BY line
), entries AS (
    SELECT * FROM (SELECT snapshot_date, pos, @code(sku) AS sku, stock FROM stock_snapshots)
    WHERE sku IS NOT NULL AND stock IS NOT NULL
), points AS (
    SELECT snapshot_date, sku, stock FROM entries
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, sku ORDER BY pos) = 1
), moves AS (
    SELECT *, stock - lag(stock) OVER by_date AS move, lag(snapshot_date) OVER by_date AS date_before
    FROM points
    WINDOW by_date AS (PARTITION BY sku ORDER BY snapshot_date)
), previous_points AS (
    SELECT sku, stock FROM (SELECT pos, @code(sku) AS sku, stock FROM previous_stock)
    WHERE sku IS NOT NULL AND stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY pos) = 1
), stock_per_report AS (
    SELECT r.report_ts, r.report_date, r.landed_ts, p.sku, coalesce(v.available, 0) AS ref_stock
    FROM reports r
    JOIN products p ON true
    LEFT JOIN ref_readings v ON v.report_ts = r.report_ts AND v.sku = p.sku
), today AS (
    SELECT p.*,
           coalesce(c.sort_order, 0) AS sort_order,
           coalesce(c.units_per_box, 1) AS units_per_box,
           coalesce(v.available, 0) AS ref_stock,
           coalesce(run.stock, 0) AS stock_prev_run,
           coalesce(d1.stock, 0) AS stock_1d,
           coalesce(d7.stock, 0) AS stock_7d,
           p.sku IN (FROM general_codes) AS in_general,
           p.sku IN (FROM special_codes) AS in_special,
           l.line_order,
           l.line_order IS NOT NULL AS on_active_line
    FROM products p
    LEFT JOIN catalog_entries c ON c.sku = p.sku
    LEFT JOIN lines l ON l.line = p.line
    LEFT JOIN (FROM latest_readings WHERE warehouse = 'VES') v ON v.sku = p.sku
    LEFT JOIN previous_points run ON run.sku = p.sku
    LEFT JOIN (FROM points WHERE snapshot_date = (SELECT run_date - 1 FROM latest)) d1 ON d1.sku = p.sku
    LEFT JOIN (FROM points WHERE snapshot_date = (SELECT run_date - 7 FROM latest)) d7 ON d7.sku = p.sku
), feed_products AS (
    SELECT * FROM today WHERE in_special OR (in_general AND on_active_line)
), new_snapshot AS (
    SELECT run_date AS snapshot_date, sku, ref_stock AS stock
    FROM today, latest
    WHERE run_date IS NOT NULL AND run_date NOT IN (SELECT snapshot_date FROM points)
), listed_history AS (
    SELECT snapshot_date, sku, avg(stock) AS stock
    FROM (SELECT snapshot_date, sku, stock FROM entries UNION ALL FROM new_snapshot)
    WHERE sku IN (FROM general_codes)
    GROUP BY ALL
), trends AS (
    SELECT sku,
           list({'snapshot_date': snapshot_date, 'stock': coalesce(stock, 0)} ORDER BY snapshot_date)
               AS history,
           CASE WHEN len(history) < 7 THEN '➖ Sin Datos Históricos (menos de 7 días)'
                WHEN history[-1].stock > history[-7].stock THEN '📈 Aumento'
                WHEN history[-1].stock < history[-7].stock THEN '📉 Disminución'
                ELSE '↔️ Se Mantiene' END AS trend
    FROM (SELECT DISTINCT sku FROM listed_history)
    JOIN (SELECT DISTINCT snapshot_date FROM listed_history) ON true
    LEFT JOIN listed_history USING (sku, snapshot_date)
    GROUP BY sku
), line_rows AS (
    SELECT line, line_order, row_number() OVER (PARTITION BY line ORDER BY sort_order, sku) AS rank,
           sku, ean, name, units_per_box, ref_stock
    FROM today WHERE in_general AND on_active_line
), postings AS (
    SELECT DISTINCT * FROM (
        SELECT sku, unnest(@words(name) || [lower(sku), lower(ean), lower(ean_14)]) AS keyword
        FROM products WHERE line IN (SELECT line FROM lines)
    ) WHERE keyword <> ''
)
