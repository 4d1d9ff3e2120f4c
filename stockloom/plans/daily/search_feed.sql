SELECT sku, name, ean, ean_14, units_per_box, ref_stock, line, keywords, price, unit_kg
FROM today
JOIN (SELECT sku, string_agg(keyword, ' ' ORDER BY keyword) AS keywords FROM postings GROUP BY sku)
    USING (sku)
