WITH descriptions AS (
    SELECT sku, @words(item_name) AS words FROM readings
    WHERE sku NOT IN (SELECT sku FROM products)
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY report_ts DESC, pos) = 1
), names AS (
    SELECT sku, @words(name) AS words FROM products
)
SELECT d.sku AS unknown_sku, n.sku, count(*) / (d.size + n.size - count(*)) AS similarity
FROM (SELECT sku, len(words) AS size, unnest(words) AS word FROM descriptions) d
JOIN (SELECT sku, len(words) AS size, unnest(words) AS word FROM names) n USING (word)
GROUP BY d.sku, n.sku, d.size, n.size
HAVING similarity >= 0.8
