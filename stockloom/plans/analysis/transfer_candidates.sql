WITH sources AS (
    SELECT sku, warehouse, available, sum(available) OVER (PARTITION BY sku) AS elsewhere
    FROM latest_readings WHERE warehouse <> 'VES' AND available > 0
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY available DESC, warehouse) = 1
), sold_out AS (
    SELECT sku, ref_stock, greatest(units_per_box, 1) AS units_per_box FROM today WHERE ref_stock <= 0
)
SELECT sku, ref_stock, warehouse AS from_warehouse, available, units_per_box,
       available // units_per_box AS boxes, available % units_per_box AS loose_units,
       elsewhere::BIGINT AS available_elsewhere
FROM sold_out JOIN sources USING (sku)
