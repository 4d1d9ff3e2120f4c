WITH RECURSIVE holders AS (
    SELECT * FROM (SELECT sku, unnest([ean, ean_14]) AS barcode FROM products)
    WHERE regexp_full_match(barcode, '[0-9]{13,14}') AND NOT regexp_full_match(barcode, '0+')
), reachable(sku, other) AS (
    SELECT sku, sku FROM products
    UNION
    SELECT r.sku, b.sku
    FROM reachable r JOIN holders a ON a.sku = r.other JOIN holders b ON b.barcode = a.barcode
)
SELECT sku, group_sku, count(*) OVER same_group AS group_size,
       (sum(ref_stock) OVER same_group)::BIGINT AS group_ref_stock
FROM (SELECT sku, min(other) AS group_sku FROM reachable GROUP BY sku)
JOIN today USING (sku)
WINDOW same_group AS (PARTITION BY group_sku)
