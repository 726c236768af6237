"""Spark jobs, organised into one package per data domain.

Jobs take DataFrames, paths or tables. Each package's ``queries`` module exposes ``(spark, data_dir)`` functions that
run its jobs on a folder of Parquet tables, and ``expected_sql`` defines the equivalent DuckDB queries for the tests.
"""
