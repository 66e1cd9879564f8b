"""Batch jobs.

Each job takes a SparkSession and a directory of input tables, and returns a DataFrame. Jobs that
persist output also take ``out_dir``; if it is omitted, they write to a new scratch directory. Each
job module has a companion ``_sql`` module with independent DuckDB reference queries for the tests.
"""
