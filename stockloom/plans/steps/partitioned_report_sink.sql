SELECT line, line_order, count(*) AS row_count, max(rank) AS last_rank,
       sum(ref_stock)::BIGINT AS stock_sum
FROM line_rows GROUP BY ALL
