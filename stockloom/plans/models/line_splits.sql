SELECT sku, line,
       CASE WHEN line IS NULL OR line = '' THEN 'unlabelled' WHEN pos % 5 = 0 THEN 'test' ELSE 'train' END
           AS split
FROM products
