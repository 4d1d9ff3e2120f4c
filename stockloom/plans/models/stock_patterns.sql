SELECT sku, count(*) FILTER (stock <= 0) / count(*) AS out_share,
       count(*) FILTER (move < 0) / count(move) AS fall_share,
       count(*) FILTER (move > 0) / count(move) AS rise_share
FROM moves GROUP BY sku HAVING count(*) >= 7
