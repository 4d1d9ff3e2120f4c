SELECT sku AS raw, count(*) AS uses, @code(sku) AS clean FROM stock_rows GROUP BY sku
