"""Batch jobs: each reads its input, applies operators, writes any outputs and returns a DataFrame.

Every job takes ``(spark, data_dir)`` as its first arguments. Jobs that write output also take a ``target``, which
defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries,
which the tests use as independent reference implementations.
"""
