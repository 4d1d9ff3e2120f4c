SELECT sku, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS all_rows
FROM (SELECT @code(sku) AS sku FROM stock_rows)
WHERE sku IS NOT NULL
GROUP BY sku
QUALIFY estimated_rows * 100 >= all_rows
