"""plans of spark_tabular."""
