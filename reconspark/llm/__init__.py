"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface, and the job
``(spark, data_dir) -> DataFrame`` that applies it to a standard table.
Nothing else in the library imports this package.
"""
