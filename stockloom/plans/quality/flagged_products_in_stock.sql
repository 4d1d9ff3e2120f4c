SELECT sku, inactive, discontinued, in_general OR in_special AS listed,
       coalesce(units, 0)::BIGINT AS total_units, total_units * price AS stock_value
FROM today
LEFT JOIN (SELECT sku, sum(total) AS units FROM latest_readings GROUP BY sku) USING (sku)
WHERE (inactive OR discontinued) AND (listed OR total_units > 0)
