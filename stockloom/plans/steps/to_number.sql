SELECT raw, count(*) AS uses, @number(raw) AS clean
FROM (SELECT unnest([price, unit_kg]) AS raw FROM product_master) GROUP BY raw
