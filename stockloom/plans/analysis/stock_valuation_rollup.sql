SELECT ['line_warehouse', 'line', 'warehouse', 'all'][grouping(product_line, place) + 1] AS level,
       coalesce(product_line, '*') AS line, coalesce(place, '*') AS warehouse,
       count(DISTINCT sku) AS products, sum(total)::BIGINT AS units,
       sum(total * price) AS stock_value, sum(total * unit_kg) AS weight_kg
FROM (
    SELECT sku, coalesce(line, '') AS product_line, warehouse AS place, total, price, unit_kg
    FROM latest_readings JOIN products USING (sku) WHERE total > 0
)
GROUP BY CUBE (product_line, place)
HAVING count(*) > 0
