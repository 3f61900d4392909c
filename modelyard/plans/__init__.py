"""Batch jobs that run on a data directory.

A job is a function ``job(spark, data_dir)`` that returns its result as a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory in the shared workspace.
Each ``*_sql`` module holds the DuckDB reference queries used to test the matching job module.
"""
