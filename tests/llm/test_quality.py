import re

import pytest
from pyspark.sql import functions as F

from reconspark.llm.quality import judge, order_rules, quality_rules

from .corpus import documents, odd_documents, prose


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = {w: windows.count(w) for w in set(windows)}
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_match_brute_force(spark):
    line = prose(3, 10)
    texts = {i: prose(i, 10 * i) for i in range(1, 9)}
    texts |= {20: "\n".join([line, prose(4, 30), line, line]), 21: "a b " * 40, 22: "x " * 8, 23: "x " * 9,
              24: " ".join([prose(5, 8, 8), "mid", prose(5, 8, 8)]), 25: "a#b <c> $%&|*\n\n a#b", 26: None, 27: "é 漢 \x0b"}
    for r in judge(documents(spark, texts)).collect():
        want = expected(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_clean_text_stays_and_junk_goes(spark):
    clean = prose(1, 100)
    texts = {1: clean, 2: clean.upper(), 3: clean.replace(" ", "### "), 4: clean.replace(" ", "!! "), 5: "word " * 50}
    assert {r.doc_id for r in judge(documents(spark, texts)).collect() if r.kept} == {1}


def test_rule_order_follows_rejections_and_not_the_verdict(spark):
    sample = documents(spark, {i: "x" for i in range(50)})
    rules = {"never": F.lit(False), "always": F.col("doc_id") >= 0}
    assert order_rules(sample, rules)[0] == "always"
    docs = documents(spark, {i: prose(i, 60).upper() if i % 3 else prose(i, 60) for i in range(30)})
    verdicts = lambda rules: {(r.doc_id, r.kept) for r in judge(docs, rules=rules).collect()}
    assert verdicts(quality_rules()) == verdicts(dict(reversed(quality_rules().items())))


def test_odd_rows(spark):
    rows = judge(odd_documents(spark)).collect()
    assert len(rows) == 13
    assert all(r.base_failed and not r.kept for r in rows if not r.text.strip())
    assert judge(odd_documents(spark).limit(0)).count() == 0


def test_agrees_with_quality_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").dropDuplicates(["doc_id"])
    judged = judge(docs).filter("n_words >= 20").join(labels, "doc_id")
    rates = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] == pytest.approx(1, abs=0.01) and rates[0] < 0.15
