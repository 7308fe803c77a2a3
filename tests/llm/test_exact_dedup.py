import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from reconspark.llm.exact_dedup import double_directory, find_copies

from .corpus import documents, odd_documents, prose


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {doc_id: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, doc_id in g}


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in df.collect()}


def test_copies_match_brute_force_even_when_keys_collide(spark):
    rows = [(i, prose(i % 40, 5 + i % 7)) for i in range(200)] + [(900 + i, "a  b" + " " * i) for i in range(5)]
    rows += [(950, None), (951, ""), (952, "\t\n")]
    docs = documents(spark, rows)
    assert found(find_copies(docs)) == expected(rows)
    # Eight different keys only, so that most texts are chained behind another one.
    colliding = F.xxhash64("normalised").bitwiseAND(F.lit(-(1 << 61)))
    result = find_copies(docs, key=colliding, bucket_entries=3)
    assert found(result) == expected(rows)
    assert result.agg(F.max("link")).first()[0] > 1


def test_overfull_buckets_split_by_doubling():
    assert {b for _, b, _ in double_directory({0: 5}, 10, bits=3)} == {0}
    rows = double_directory({0: 6, 1: 6, 7: 2}, 6, bits=3)
    assert len(rows) == 8 and [r[2] for r in rows] == [3, 3, 2, 2, 1, 1, 1, 1]


def test_odd_rows(spark):
    rows = find_copies(odd_documents(spark)).collect()
    assert len(rows) == 13
    kept = [r for r in rows if r.kept]
    assert len(kept) == len({r.text_sha256 for r in rows}) == len({r.text_sha256 for r in kept})
    assert [r.keep_id for r in rows if r.doc_id == 5] == [4]
    assert find_copies(odd_documents(spark).limit(0)).count() == 0
