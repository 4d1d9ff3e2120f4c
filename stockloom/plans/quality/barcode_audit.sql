WITH barcodes AS (
    SELECT sku, 'ean' AS field, ean AS barcode, 13 AS digits FROM products
    UNION ALL
    SELECT sku, 'ean_14', ean_14, 14 FROM products
)
SELECT sku, field, barcode,
       CASE WHEN length(barcode) <> digits OR NOT regexp_full_match(barcode, '[0-9]+') THEN 'malformed'
            WHEN list_sum([TRY_CAST(reverse(barcode)[i] AS INTEGER) * if(i % 2 = 1, 1, 3)
                           FOR i IN range(1, digits + 1)]) % 10 <> 0 THEN 'bad_check_digit'
            ELSE 'ok' END AS status,
       count(*) OVER (PARTITION BY field, barcode) AS holders
FROM barcodes WHERE barcode <> ''
QUALIFY status <> 'ok' OR holders > 1
