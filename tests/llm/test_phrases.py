import random
import re
from collections import Counter

import pyarrow.parquet as pq

from reconspark.llm import phrases
from reconspark.llm.phrases import collocations, document_collocations
from reconspark.llm.staging import staged

from .corpus import documents, odd_documents


def by_counting(rows, min_count, top, longest=4):
    """The same report from one count of every phrase in memory."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    covered = {(p[0], *p[i:i + k]) for p, f in candidates.items() for k in range(2, len(p) - 1)
               for i in range(1, len(p) - k + 1) if 100 * f >= 80 * counts[(p[0], *p[i:i + k])]}
    report = []
    for lang in totals:
        found = []
        for p, a in candidates.items():
            if p[0] == lang and p not in covered:
                cuts = [(2_000_000 * a // (counts[p[:k]] + counts[(lang, *p[k:])]), k) for k in range(2, len(p))]
                score, k = min(cuts)
                phrase = " ".join(p[1:])
                found.append((-score, -a, phrase.encode(), phrase, counts[p[:k]], counts[(lang, *p[k:])]))
        report += [(lang, rank, phrase, -a, l, r, totals[lang], -score)
                   for rank, (score, a, _, phrase, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(report)


def test_equals_counting_every_phrase(spark):
    r = random.Random(1)
    words = ["ba", "Ko", "ri", "mu", "é", "漢字", "x" * 90, "a-b", "É"]
    rows = [(r.choice(["en", "fr", None]), "".join(
        r.choice(words[:r.randint(1, 9)]) + r.choice([" ", " ", "  ", "\t", " ", ", ", "\n", ".", "\r\n", "\x0b"])
        for _ in range(r.randint(0, 200)))) for _ in range(150)]
    table = spark.createDataFrame([*rows, ("en", None), ("de", "")], "lang string, text string").repartition(5)
    for min_count, top in ((3, 1000), (10, 7)):
        found = sorted(map(tuple, collocations(table, min_count=min_count, top=top).collect()))
        assert found == by_counting([*rows, ("en", None), ("de", "")], min_count, top)


def test_given_documents(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("lang", "text").collect()
    found = sorted(map(tuple, document_collocations(spark, f"{data_root}/sf0.01").collect()))
    assert found == by_counting(rows, 30, 2000)


def test_odd_rows(spark):
    rows = [tuple(r) for r in odd_documents(spark).select("lang", "text").collect()]
    assert sorted(map(tuple, collocations(odd_documents(spark), min_count=5).collect())) == by_counting(rows, 5, 2000)
    assert collocations(odd_documents(spark).limit(0)).count() == 0
    assert collocations(documents(spark, {1: "one two", 2: None})).count() == 0


def test_relations_are_stored_a_few_rows_at_a_time(spark):
    docs = spark.range(0, 40, 1, 1).selectExpr("concat('l', id) AS lang", "'one two one two' AS text")
    relation = staged(phrases.word_relation(docs), "relation", rows_at_once=phrases.ROWS_AT_ONCE)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in relation.inputFiles()]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(groups) == 40 and max(groups) <= phrases.ROWS_AT_ONCE
