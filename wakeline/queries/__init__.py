"""Predefined queries over a folder of Parquet tables.

Each query takes ``(spark, tables_dir)`` and returns a DataFrame. Queries that run a job use a new folder in the
shared scratch space and return the job's persisted output. The ``*_sql`` modules contain equivalent DuckDB SQL,
which the tests use as a reference.
"""
