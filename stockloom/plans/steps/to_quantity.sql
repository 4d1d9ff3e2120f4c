SELECT raw, count(*) AS uses, trunc(@number(raw))::BIGINT AS clean
FROM (SELECT unnest([total, reserved, available]) AS raw FROM stock_rows) GROUP BY raw
