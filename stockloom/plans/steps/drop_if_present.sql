SELECT * EXCLUDE (inactive, discontinued) FROM product_master
