"""DataFrame -> DataFrame operators: cleaning, joins, marts, checks and analytics."""
