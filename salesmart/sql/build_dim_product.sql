SELECT pID, productName FROM lk_products
