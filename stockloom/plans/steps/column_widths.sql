WITH watched AS (
    SELECT c.pos, c.sku, c.reason, t.sku AS product, t.units_per_box, stock_1d, stock_7d, ref_stock
    FROM catalog_rows c LEFT JOIN today t ON t.sku = c.sku WHERE source = 'special'
), longest AS (
    SELECT unnest(['fila', 'codigo', 'u_por_caja', 'stock_ayer', 'stock_hace_1_semana', 'motivo',
                   'Diferencia_Hoy_Ayer']) AS header,
           unnest([max(length(pos::VARCHAR)), max(length(sku)), max(length(units_per_box::VARCHAR)),
                   max(length(stock_1d::VARCHAR)), max(length(stock_7d::VARCHAR)), max(length(reason)),
                   max(length((ref_stock - stock_1d)::VARCHAR))]) AS characters
    FROM watched
    UNION ALL
    SELECT warehouse || '_disponible',
           max(length(available::VARCHAR)) FILTER (sku IN (SELECT product FROM watched))
    FROM latest_readings GROUP BY warehouse
)
SELECT header, (2 + greatest(length(header), characters))::INTEGER AS width FROM longest
UNION ALL
SELECT 'nombre', 50
