"""streaming of spark_tabular."""
