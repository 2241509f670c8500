"""Predefined queries over a data directory, each a function taking ``(spark, data_dir)``.

A data directory stores the tables defined in :mod:`starsift.schemas` as ``<name>.parquet``. Queries
that write output use a new directory under ``spark.checkpoint.dir``; use the jobs in
:mod:`starsift.plans` to choose the output path. Queries expressible in SQL have a DuckDB reference
implementation in the matching ``*_sql`` module, and the tests compare the results.
"""
