"""Batch jobs over a study's tables.

A job takes ``(spark, data_dir)`` and returns its result. Jobs that write tables also take an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module is a DuckDB SQL reference implementation of the matching job module, used by the tests.
"""
