"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory is never modified. Queries that run a job write to ``out_dir``, which defaults to a temporary
directory that lasts for the lifetime of the application. Each module has a ``*_sql`` counterpart with an independent
DuckDB SQL implementation, which the tests use as a reference.
"""
