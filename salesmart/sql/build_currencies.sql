SELECT * FROM lk_currencies
