"""Generic DataFrame operators: cleaning, statistics, ordering, joins, text, similarity, models."""
