SELECT *, sku IN (FROM general_codes) AS in_general, sku IN (FROM special_codes) AS in_special
FROM catalog_entries
