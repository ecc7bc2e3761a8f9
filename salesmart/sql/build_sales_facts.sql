SELECT * FROM sales_facts_table
