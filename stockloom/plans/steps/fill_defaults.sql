SELECT * FROM (
    SELECT sku, sort_order, units_per_box, ref_stock, in_general OR in_special AS has_entry,
           sku IN (SELECT sku FROM latest_readings WHERE warehouse = 'VES') AS has_reading
    FROM today
) WHERE NOT has_entry OR NOT has_reading
