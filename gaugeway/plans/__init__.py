"""Predefined queries that take ``(spark, data_dir)`` and run the library on a data folder.

A data folder holds each input table as ``<name>.parquet``. Queries that run a job give it a new
directory in the shared scratch space and return the output written there.
"""
