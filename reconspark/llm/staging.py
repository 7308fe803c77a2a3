"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.session import work_path


def staged(df: DataFrame, name: str, *partition_by: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return it read back.

    Later steps start from the files, so a lost executor costs the tasks it
    ran and not the work before them, and columns that are not asked for are
    not read.  ``rows_at_once`` is for rows of a megabyte or so: writers and
    readers then hold so many of them in memory, and not a whole file's.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    writer = df.write.option("compression", "zstd")
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once)
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, **columns: list[float]) -> DataFrame:
    """A table made on the driver: ``id`` counting from 0, and each column's numbers as doubles.

    For tables of a fixed size.  The numbers travel as one constant per
    column, so neither the plan nor any task handles Python objects.
    """
    n = len(next(iter(columns.values())))
    constants = {name: F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")
                 for name, values in columns.items()}
    at = F.col("id").cast("int")
    return spark.range(0, n, 1, 1).select(F.col("id").cast("int").alias("id"),
                                          *(F.get(c, at).alias(name) for name, c in constants.items()))
