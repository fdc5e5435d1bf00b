"""functions of spark_tabular."""
