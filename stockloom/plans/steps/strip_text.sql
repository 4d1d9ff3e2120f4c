SELECT line AS raw, count(*) AS uses, @strip(line) AS clean FROM product_master GROUP BY line
