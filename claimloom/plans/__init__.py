"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory holds either the raw tables as ``NAME.parquet`` or a lake built by the jobs. It is treated
as read-only: a query that runs a job writes to a new directory under ``spark.checkpoint.dir``.
"""
