"""Domain jobs. Each public job takes (spark, tables_root) and returns a DataFrame."""
