WITH offers AS (
    SELECT attempt, count(sku) AS offered, count(sku) FILTER (name IS NULL OR line IS NULL) AS invalid,
           offered > 0 AND invalid = 0 AS published, sum(ref_stock)::BIGINT AS stock_sum
    FROM (VALUES (1), (2)) attempts(attempt)
    LEFT JOIN today ON attempt = 2 OR in_general OR in_special
    GROUP BY attempt
)
SELECT attempt, offered, invalid, published,
       coalesce(arg_max(offered, attempt) FILTER (published) OVER so_far, 0) AS live_records,
       coalesce(arg_max(stock_sum, attempt) FILTER (published) OVER so_far, 0) AS live_stock_sum
FROM offers
WINDOW so_far AS (ORDER BY attempt)
