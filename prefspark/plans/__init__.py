"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``x_sql`` module
holds the DuckDB SQL reference implementation of module ``x``, and the tests compare their results.
"""
