"""Predefined queries over a directory of named Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate output is written to a new directory under
``spark.checkpoint.dir``; to choose the paths, call the plans and operators directly. The ``*_sql`` modules provide
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
