import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reconspark.llm.packing import BestFit, WordEncoder, default_tokenizer, packed_sequences

from .corpus import documents, odd_documents, prose


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def check_round_trip(rows, texts, tokenizer):
    """Every document's ids come back in order, and every sequence is filled without gaps or overlaps."""
    documents_, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents_[r.doc_id].append((r.start, r.piece, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(documents_[doc_id])
        assert sum((p[2] for p in parts), []) == ids
        assert [p[1] for p in parts] == list(range(math.ceil(len(ids) / 2048)))
        assert all(len(p[2]) == 2048 for p in parts[:-1])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    return len(sequences)


def test_round_trip_of_packed_documents(spark, tokenizer):
    texts = {i: prose(i, random.Random(i).randint(1, 900)) for i in range(150)}
    texts |= {500: prose(500, 9000), 501: None, 502: "", 503: "<|endoftext|> It's 1234 Ünïcode x 漢字 y " + "q" * 300}
    rows = packed_sequences(documents(spark, texts)).collect()
    n = check_round_trip(rows, texts, tokenizer)
    assert n <= 1.05 * sum(r.length for r in rows) / 2048 + 1


def test_word_by_word_ids_equal_whole_text_ids(spark, data_root, tokenizer):
    encode = WordEncoder(default_tokenizer())
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for (text,) in docs.select("text").collect():
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_best_fit_takes_the_fullest_and_closes_the_fullest():
    fit = BestFit(10, 2)
    assert [fit.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    fit = BestFit(10, 2)
    assert [fit.place(n) for n in (6, 7, 8, 2, 3)] == [(0, 0), (1, 0), (2, 0), (2, 8), (0, 6)]


def test_few_open_sequences_still_fill_well():
    r = random.Random(0)
    lengths = [min(2048, int(r.lognormvariate(5.5, 1)) + 1) for _ in range(50_000)]
    fit = BestFit(2048, 256)
    for n in lengths:
        fit.place(n)
    assert fit.open <= 256 and fit.count <= 1.01 * sum(lengths) / 2048


def test_odd_rows(spark):
    rows = packed_sequences(odd_documents(spark)).collect()
    assert sum(r.start == 0 for r in rows) == 13
    assert all(zlib.crc32(r.ids) == zlib.crc32(b"\0\0\0\0") for r in rows if r.doc_id in (1, 2, 3, 10))
    assert packed_sequences(odd_documents(spark).limit(0)).count() == 0
    assert packed_sequences(odd_documents(spark)).groupBy("sequence_id").agg(F.sum("length")).count() >= 15
