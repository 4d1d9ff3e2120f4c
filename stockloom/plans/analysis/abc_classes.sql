WITH valued AS (
    SELECT sku, (sum(total) * round(price * 100)::BIGINT)::BIGINT AS value_cents
    FROM latest_readings JOIN products USING (sku)
    GROUP BY sku, price
    HAVING sum(total) > 0 AND round(price * 100) > 0
)
SELECT sku, value_cents, row_number() OVER by_value AS rank,
       (sum(value_cents) OVER by_value - value_cents)::DOUBLE / (sum(value_cents) OVER ())::DOUBLE
           AS share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM valued
WINDOW by_value AS (ORDER BY value_cents DESC, sku)
