"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write output accept an optional
``out_dir``, which defaults to the checkpoint directory.
"""
