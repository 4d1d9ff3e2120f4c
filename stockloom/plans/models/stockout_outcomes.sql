SELECT sku, stock,
       EXISTS (FROM points n WHERE n.sku = c.sku AND n.snapshot_date > c.snapshot_date AND n.stock <= 0)
           AS sold_out
FROM (FROM points QUALIFY dense_rank() OVER (ORDER BY snapshot_date DESC) = 8) c
WHERE stock > 0
