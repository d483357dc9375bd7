"""Read exports and write results on any Spark-supported file system."""
