"""Batch jobs over the company tables.

Each job takes a SparkSession and the source data directory, and returns a DataFrame. Jobs that
write tables also take an ``output_dir``. Each module has a companion ``<module>_sql`` with
equivalent DuckDB queries, which the tests use as a reference implementation.
"""
