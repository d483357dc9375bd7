"""Column expressions for the store's documents, using only built-in Spark functions."""
