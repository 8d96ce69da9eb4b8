"""Predefined jobs that apply the operators to the standard tables with default parameters.

Each job is a function that takes ``(spark, data_dir)`` and returns its result. Jobs that write
output also accept ``output_dir``; if omitted, the output goes to scratch space and is kept for the
lifetime of the application. Each module has a companion ``_sql`` module with equivalent DuckDB
queries, which the tests use as a reference.
"""
