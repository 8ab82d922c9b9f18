"""Spark jobs, grouped by domain.

Each module defines functions that transform DataFrames or write them to a store, followed by job
entry points with the signature ``(spark, data_dir)``. An entry point reads tables from a data directory,
writes only under a new subdirectory of ``spark.checkpoint.dir``, and returns its result or a summary
of what it wrote. Each domain's ``sql`` module provides equivalent DuckDB queries for the tests.
"""
