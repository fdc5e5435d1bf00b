"""sources of spark_tabular."""
