"""Ready-to-run queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries that write output also take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Where a query can be expressed in SQL, `sql/<name>.sql` holds a DuckDB reference version that the tests compare it to.
"""
