SELECT line, line_order, count(sku) AS products,
       count(sku) FILTER (sku IN (FROM general_codes)) AS listed_products
FROM lines LEFT JOIN products USING (line)
GROUP BY line, line_order
