"""Named queries: each takes ``(spark, data_dir)`` and runs one job or report with its defaults.

Queries that publish files write them to a new directory under ``spark.checkpoint.dir``. Each
module has a companion ``*_sql`` module with equivalent DuckDB reference queries for the tests.
"""
