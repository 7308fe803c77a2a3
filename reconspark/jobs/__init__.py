"""Ready-made jobs over the standard tables.

Each job is a function ``(spark, data_dir, **parameters) -> DataFrame`` that
reads the Parquet tables below ``data_dir`` and returns its result lazily.
Parameters default to one daily run (run date 2026-12-02, history from
2016-01-01, gaps reported from 2022-01-01); pass others as keywords.
"""
