"""Batch jobs.

Each job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write
data also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module provides DuckDB SQL reference implementations of
the matching module's jobs, which the tests compare against.
"""
