"""operators of spark_tabular."""
