"""From raw documents to packed training sequences.

``run(spark, data_dir)`` applies ``STAGES`` to ``documents.parquet``.  Each
stage is a function of the session, the documents that its predecessor left,
and the data folder; its result is written to the shared work folder and read
back, so the next stage starts from files.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.llm import line_chunks, mixing, near_duplicates, packing, quality
from reconspark.llm.staging import staged


# Documents above this probability of a domain without a target go.
UNWANTED_ABOVE = 0.5


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null, empty and very short texts do not."""
    return quality.judge(docs).filter("kept").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document has; null texts stay null."""
    return line_chunks.remove_repeated_passages(docs)


def only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` and text are in ``chosen`` (``doc_id, text_key``), whole-row repeats once.

    A row travels as one column, so that the documents' columns may have any names.
    """
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("text_key").alias("chosen_key")).distinct()
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), F.struct("*").alias("doc"))
    same = F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("text_key") == F.col("chosen_key"))
    return rows.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Null, empty and blank texts are alike, so one of them stays.
    """
    return only(docs, near_duplicates.one_of_each_group(docs))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the target mixture of domains uses; none is repeated, as the packer takes each once.

    A document that is likely to be of a domain without a target goes, and one
    whose most probable domain is the first, clean one stays.  The fitted rates
    decide on the others.  Null and empty texts have the labels' prior.
    """
    labelled = mixing.labelled_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                         spark.read.parquet(f"{data_dir}/labels.parquet"))
    mixed = mixing.mix(docs, labelled, mixing.TARGETS)
    unwanted = sum(F.col("posterior")[i] for i, w in enumerate(mixing.TARGETS.values()) if not w)
    clean = F.col("posterior")[0] == F.array_max("posterior")
    used = F.when(unwanted > UNWANTED_ABOVE, False).when(clean, True).otherwise(F.col("copies") > 0)
    return only(docs, mixed.where(used))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences as rows of document pieces with their token ids."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage for the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
