SELECT source, pos, sku, sort_order, units_per_box, coalesce(reason, '') AS reason FROM catalog_rows
