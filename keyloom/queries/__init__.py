"""Predefined queries over a folder of tables, each a function of ``(spark, folder)``.

The folder contains ``<name>.parquet`` for each table described in the README. Queries write any output to a new
scratch path in the session's shared folder; call the underlying job in :mod:`keyloom.plans` to choose the path.
The ``*_SQL`` constants are DuckDB reference queries that the tests compare the results against.
"""
