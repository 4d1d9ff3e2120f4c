SELECT line, if(ref_stock > stock_1d, 'up', 'down') AS direction,
       (row_number() OVER (
           PARTITION BY line, direction ORDER BY abs(ref_stock - stock_1d) DESC, sku
       ))::INTEGER AS rank,
       sku, ref_stock, stock_1d, ref_stock - stock_1d AS delta_1d
FROM today WHERE on_active_line AND ref_stock <> stock_1d
QUALIFY rank <= 10
