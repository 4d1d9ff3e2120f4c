SELECT sku, warehouse, pos, total, reserved, available FROM latest_readings
