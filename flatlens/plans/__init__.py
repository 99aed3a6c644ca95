"""Batch queries and jobs over a directory of input tables.

A query takes ``(spark, input_dir)`` and returns a DataFrame. A job also takes an ``output_dir``,
writes its tables there and returns the main one. Each ``*_sql`` module holds the DuckDB reference
queries for the corresponding Spark module, which the tests compare against.
"""
