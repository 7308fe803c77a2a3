"""Every stage of the corpus pipeline on made-up documents with odd rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .corpus import documents, odd_documents, prose

TAKEN = ("_key", "_removed", "_rank", "_text_key", "_id", "rank", "text_key", "removed", "doc", "chosen_id", "posterior", "ids")


@pytest.fixture(scope="module")
def odd_rows(spark):
    return odd_documents(spark).withColumns({c: F.lit("clash") for c in TAKEN})


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=lambda s: s if isinstance(s, str) else "")
def test_stages_take_odd_rows_and_empty_tables(spark, data_root, odd_rows, name, stage):
    folder = f"{data_root}/sf0.001"
    found = stage(spark, odd_rows, folder)
    if name != "packing":
        assert found.columns == odd_rows.columns
        assert {r.doc_id for r in found.collect()} <= {r.doc_id for r in odd_rows.collect()}
    else:
        assert found.where("start = 0").count() == odd_rows.count()
    assert stage(spark, odd_rows.limit(0), folder).count() == 0


def test_near_duplicates_leave_one_of_each_group(spark):
    text = prose(1, 300)
    docs = documents(spark, {5: text, 3: text + " end", 9: text, 7: prose(2, 300), 8: None, 2: ""})
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {3, 7, 2}


def test_mixing_drops_toxic_documents_and_keeps_clean_ones(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL AND toxic IS NOT NULL")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(labels.select("doc_id"), "doc_id", "left_semi")
    kept = corpus_pipeline.mix_to_targets(spark, docs, folder).select("doc_id", F.lit(True).alias("kept"))
    shares = {(r.toxic, r.quality): r.share for r in docs.join(labels, "doc_id").join(kept, "doc_id", "left").groupBy(
        "toxic", "quality").agg(F.avg(F.coalesce("kept", F.lit(False)).cast("int")).alias("share")).collect()}
    # Measured: 0.997 of the clean and 0.24 to 0.25 of the toxic documents stay.
    assert shares[0, 1] > 0.985
    assert max(share for (toxic, _), share in shares.items() if toxic) < 0.3
