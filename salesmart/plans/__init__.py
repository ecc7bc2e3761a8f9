"""Table builders, the two loads, analytical queries and report datasets."""
