SELECT * FROM rep_facts_table
