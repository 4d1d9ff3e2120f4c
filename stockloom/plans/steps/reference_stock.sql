SELECT sku, available AS ref_stock FROM latest_readings WHERE warehouse = 'VES'
