SELECT * FROM rep_ranks
