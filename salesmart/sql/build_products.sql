SELECT * FROM lk_products
