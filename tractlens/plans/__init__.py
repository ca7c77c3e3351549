"""Runnable jobs.

Every public function in these modules takes a SparkSession and the directory containing its input
tables, and returns a DataFrame. Jobs that write output also take ``output_dir``, which defaults to
a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module defines the expected results of the corresponding job module in plain DuckDB
SQL. Jobs never run this SQL: it is an independent reference implementation used by the tests.
"""
