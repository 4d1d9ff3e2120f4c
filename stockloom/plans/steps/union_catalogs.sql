SELECT source, sku, min(pos) AS first_pos, count(*) AS source_rows FROM catalog_rows GROUP BY ALL
