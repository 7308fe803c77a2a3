"""Exact duplicate search over an extendible-hash index kept on shared files.

Texts count as equal when they are identical after white space is deleted.
Every document is first written to a record file with its normalised text and
a 64-bit key.  The index over these records has one entry per distinct text.
Its directory starts as a single bucket and doubles where a bucket is
overfull, so buckets are ranges of the key and no task owns much more than
``bucket_entries`` entries, whatever the number of copies behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconspark.llm.staging import small_table, staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# The directory has at most 2**DIRECTORY_BITS cells, which bounds what is collected and broadcast.
DIRECTORY_BITS = 12


def double_directory(cells: dict[int, int], capacity: int, bits: int = DIRECTORY_BITS) -> list[tuple[int, int, int]]:
    """Directory rows ``(cell, bucket, depth)`` for entry counts per cell (the leading ``bits`` of the key).

    A bucket above ``capacity`` is split by one more bit until it fits or its
    depth reaches ``bits``.  ``bucket`` is the bucket's first cell.
    """
    rows, open_buckets = [], [(0, 0)]
    while open_buckets:
        first, depth = open_buckets.pop()
        width = 1 << (bits - depth)
        if depth < bits and sum(cells.get(c, 0) for c in range(first, first + width)) > capacity:
            open_buckets += [(first, depth + 1), (first + width // 2, depth + 1)]
        else:
            rows += [(c, first, depth) for c in range(first, first + width)]
    return sorted(rows)


def _cell(key: str) -> Column:
    return F.shiftrightunsigned(F.col(key), 64 - DIRECTORY_BITS).cast("int")


def build_index(records: DataFrame, bucket_entries: int) -> tuple[DataFrame, DataFrame]:
    """The index over ``records`` and its directory.

    Entries: ``bucket, key, link, text_sha256, keep_id, keep_row, group_size``.
    Texts are compared byte by byte while grouping; copies are combined before
    the shuffle, so a text with very many copies reaches its owner as one row
    per input task.  Different texts with the same key are chained by ``link``.
    """
    # ~id turns "smallest id" into "largest value" without overflow.
    best = F.max(F.struct("code_points", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row")))
    entries = staged(
        records.groupBy("key", "text_sha256", "normalised")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
        .select("key", "text_sha256", F.bitwise_not("best.id").alias("keep_id"),
                F.bitwise_not("best.row").alias("keep_row"), "group_size"),
        "text-entries",
    )
    cells = {r["cell"]: r["count"] for r in entries.groupBy(_cell("key").alias("cell")).count().collect()}
    capacity = max(bucket_entries, 4 * sum(cells.values()) >> DIRECTORY_BITS)
    buckets = [float(bucket) for _, bucket, _ in double_directory(cells, capacity)]
    directory = small_table(records.sparkSession, bucket=buckets).select(
        F.col("id").alias("cell"), F.col("bucket").cast("int"))
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    index = (
        entries.withColumn("cell", _cell("key"))
        .join(F.broadcast(directory), "cell")
        .repartition("bucket")
        .withColumn("link", F.row_number().over(chain))
        .select("key", "link", "text_sha256", "keep_id", "keep_row", "group_size", "bucket")
    )
    return staged(index, "text-index", "bucket"), directory


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key: Column | None = None,
                bucket_entries: int = 250_000) -> DataFrame:
    """One row per row of ``docs``: the document that stands for its text, and how many share it.

    Of equal texts the row with the most code points in the original text
    stays, then the one with the smallest id, then the first one read.  A null
    text counts as empty; empty texts equal each other; a null id sorts last.
    Rows repeated in full are separate rows of which one stays.  Other columns
    are ignored, and an empty table gives an empty result.  ``key`` replaces
    the 64-bit hash of the column ``normalised``.
    """
    records = staged(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select("doc_id", F.char_length("text").alias("code_points"),
                F.regexp_replace("text", WHITE_SPACE, "").alias("normalised"))
        .withColumns({"text_sha256": F.sha2("normalised", 256),
                      "key": F.xxhash64("normalised") if key is None else key.cast("long"),
                      "row": F.monotonically_increasing_id()}),
        "text-records",
    )
    index, directory = build_index(records, bucket_entries)
    return (
        records.select("doc_id", "row", "key", "text_sha256", _cell("key").alias("cell"))
        .join(F.broadcast(directory), "cell")
        .join(index, ["bucket", "key", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                "text_sha256", "bucket", "link")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
