SELECT c.pos AS fila, sku AS codigo, name AS nombre, coalesce(t.units_per_box, 0) AS u_por_caja,
       coalesce(stock_1d, 0) AS stock_ayer, coalesce(stock_7d, 0) AS stock_hace_1_semana,
       reason AS motivo, coalesce(ref_stock - stock_1d, 0) AS Diferencia_Hoy_Ayer
FROM catalog_rows c LEFT JOIN today t USING (sku) WHERE source = 'special'
