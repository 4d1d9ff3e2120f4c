SELECT sku AS codigo, name AS nombre, ean, ean_14, units_per_box AS u_por_caja,
       ref_stock AS stock_referencial, line AS linea,
       string_agg(keyword, ' ' ORDER BY keyword) AS keywords, price AS precio, unit_kg AS can_kg_um
FROM today JOIN postings USING (sku) GROUP BY ALL
