"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

Each query runs jobs and operators on the Parquet tables in ``data_dir``. Queries that write output
use a new directory under ``spark.checkpoint.dir`` and return the written data. Each module's ``_sql``
counterpart defines equivalent DuckDB queries, which the tests use as a reference.
"""
