"""Predefined reports and jobs over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist data write
to a new directory under ``spark.checkpoint.dir``. The ``*_SQL`` constant next to each query
holds the equivalent DuckDB SQL, and the tests compare the two results.
"""
