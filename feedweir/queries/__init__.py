"""Predefined queries that run the jobs and reports against a directory of raw tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame; any writes go to scratch space.
Where equivalent DuckDB SQL exists, it is defined next to the query, and the tests compare
the two results.
"""
