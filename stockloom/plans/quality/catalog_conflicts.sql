SELECT sku, count(*) FILTER (source = 'general') AS general_rows,
       count(*) FILTER (source = 'special') AS special_rows,
       list_sort(list(DISTINCT units_per_box)) AS pack_sizes,
       first(units_per_box ORDER BY source, pos) AS units_per_box
FROM catalog_rows GROUP BY sku HAVING len(pack_sizes) > 1
