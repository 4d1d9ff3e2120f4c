SELECT raw, count(*) AS uses, @barcode(raw) AS clean
FROM (SELECT unnest([ean, ean_14]) AS raw FROM product_master) GROUP BY raw
