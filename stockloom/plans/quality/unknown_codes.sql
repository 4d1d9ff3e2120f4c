SELECT sku, sku IN (SELECT sku FROM readings) AS in_stock, sku IN (FROM general_codes) AS in_general,
       sku IN (FROM special_codes) AS in_special, sku IN (SELECT sku FROM points) AS in_history,
       coalesce(units, 0)::BIGINT AS available_units
FROM (SELECT sku FROM readings UNION SELECT sku FROM catalog_rows UNION SELECT sku FROM points)
LEFT JOIN (SELECT sku, sum(available) AS units FROM latest_readings GROUP BY sku) USING (sku)
WHERE sku NOT IN (SELECT sku FROM products)
