"""Batch jobs.

Each module defines its DataFrame transformations first, followed by ``(spark, data_dir)`` entry points
that run them on a directory of tables. A companion ``*_sql`` module holds the equivalent DuckDB SQL
queries, which the tests use as a reference.
"""
