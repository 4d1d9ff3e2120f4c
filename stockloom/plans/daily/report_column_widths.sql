WITH cells AS (
    SELECT line,
           unnest(['Orden', 'Código', 'EAN', 'Nombre', 'U. x Caja', 'Stock VES']) AS header,
           unnest([rank::VARCHAR, sku, ean, name, units_per_box::VARCHAR, ref_stock::VARCHAR]) AS cell
    FROM line_rows
)
SELECT line, header,
       if(header = 'Nombre', 50, 2 + greatest(length(header), max(length(cell))))::INTEGER AS width
FROM cells GROUP BY line, header
