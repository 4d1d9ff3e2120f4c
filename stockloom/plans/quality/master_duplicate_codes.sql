SELECT sku, count(*) AS source_rows, min(pos) AS kept_pos,
       list_filter([
           if(count(DISTINCT [name]) > 1, 'name', NULL),
           if(count(DISTINCT [line]) > 1, 'line', NULL),
           if(count(DISTINCT ean) > 1, 'ean', NULL),
           if(count(DISTINCT ean_14) > 1, 'ean_14', NULL),
           if(count(DISTINCT price) > 1, 'price', NULL),
           if(count(DISTINCT unit_kg) > 1, 'unit_kg', NULL)
       ], lambda field: field IS NOT NULL) AS differing
FROM master_rows GROUP BY sku HAVING count(*) > 1
