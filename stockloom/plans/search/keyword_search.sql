WITH terms AS (
    SELECT search_text, unnest(@words(search_text)) AS keyword
    FROM unnest(['olla acero', 'SARTÉN rojo grande', 'linterna', 'cinta azul x12', 'varios'])
        AS searches(search_text)
)
SELECT search_text,
       (row_number() OVER (
           PARTITION BY search_text ORDER BY count(*) DESC, ref_stock DESC, sku
       ))::INTEGER AS rank,
       sku, count(*)::INTEGER AS matched_words, ref_stock
FROM terms JOIN postings USING (keyword) JOIN today USING (sku)
GROUP BY search_text, sku, ref_stock
QUALIFY rank <= 20
