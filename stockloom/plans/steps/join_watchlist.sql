SELECT c.pos, sku, reason, name, ref_stock
FROM catalog_rows c LEFT JOIN today USING (sku) WHERE source = 'special'
