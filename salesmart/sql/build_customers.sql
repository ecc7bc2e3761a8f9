SELECT * FROM lk_customers
