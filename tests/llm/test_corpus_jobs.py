import random

import numpy as np
from pyspark.sql import functions as F

from reconspark.llm import language_model, line_chunks, mixing, near_duplicates, sharding, url_trust

from .corpus import documents, odd_documents, prose


def grams(text):
    words = text.split()
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def test_similar_texts_are_linked_as_by_brute_force(spark):
    r, texts = random.Random(1), {}
    for i in range(30):
        words = prose(i, 120).split()
        texts[10 * i] = " ".join(words)
        for j in range(1, 4):
            changed = list(words)
            for at in r.sample(range(120), r.randint(1, 6)):
                changed[at] = "changed"
            texts[10 * i + j] = " ".join(changed)
    texts |= {900: texts[0], 901: "short text", 902: "short  text", 903: None, 904: ""}
    sets = {i: grams(t or "") for i, t in texts.items()}
    different = {t: i for i, t in reversed(texts.items())}
    links = {i: sum(len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) > 0
                    for t, j in different.items() if t != texts[i]) for i in texts}
    rows = {x.doc_id: x for x in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert {i: x.n_links for i, x in rows.items()} == links
    assert rows[900].class_id == rows[0].class_id == 0 and rows[904].class_id == 903 and rows[902].class_id == 901
    chosen = near_duplicates.one_of_each_group(documents(spark, texts)).collect()
    assert sorted(x.doc_id for x in chosen) == sorted({x.class_id for x in rows.values()})
    assert near_duplicates.near_duplicates(odd_documents(spark)).count() == 13
    assert near_duplicates.one_of_each_group(odd_documents(spark)).count() == 9


def test_classes_of_many_near_copies_are_those_of_brute_force(spark):
    r, texts = random.Random(2), {}
    for i in range(3):  # copies are closer to their original, which may be missing, than to each other
        words = prose(70 + i, 150).split()
        for j in range(60):
            changed = list(words)
            for at in r.sample(range(150), r.randint(1, 7)):
                changed[at] = f"changed{r.randint(1, 9)}"
            texts[100 * i + j] = " ".join(changed)
    texts |= {900: texts[0], 901: None, 902: " ", 903: prose(99, 60)}
    sets, root = {i: grams(t or "") for i, t in texts.items()}, {i: i for i in texts}
    similar = {(i, j) for i in texts for j in texts if i != j
               and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    for _ in texts:
        root = {i: min([root[i]] + [root[j] for k, j in similar if k == i]) for i in texts}
    rows = near_duplicates.grouped_documents(documents(spark, texts)).collect()
    assert {x.doc_id: x.class_id for x in rows} == root
    assert all((x.text_id, x.linked_id) in similar for x in rows if x.linked_id is not None)
    assert {x.doc_id for x in rows if x.linked_id is None} == {
        i for i, t in texts.items() if not any(k == i and texts[j] != t for k, j in similar)}
    assert near_duplicates.grouped_documents(odd_documents(spark)).count() == 13
    assert near_duplicates.grouped_documents(documents(spark, {1: "a"}).limit(0)).count() == 0
    different = {t: i for i, t in reversed(texts.items())}
    links = {i: sum((i, j) in similar for t, j in different.items() if t != texts[i]) for i in texts}
    assert {x.doc_id: x.n_links for x in rows} == links
    # A class that one task cannot hold is compared part by part, with the same counts.
    docs = near_duplicates.keyed(documents(spark, texts))
    roots = spark.createDataFrame([(x.text_key, x.class_id) for x in rows if x.n_links], "text_key long, root long").distinct()
    counts = {x.text_key: x.n_links for x in near_duplicates.link_counts(docs, roots, part_grams=2000).collect()}
    assert counts == {x.text_key: x.n_links for x in rows if x.n_links}


def test_sketches_never_differ_in_more_bits_than_sets_in_ngrams():
    r = random.Random(3)
    for n in (1, 5, 300, 5000):
        words = prose(n, n + 4).split()
        one = near_duplicates.ngram_hashes(" ".join(words))
        for changes in (0, 1, n // 20, n):
            other = near_duplicates.ngram_hashes(" ".join("new" if r.random() * n < changes else w for w in words))
            a, b = near_duplicates.parity_sketches([one, other])
            differ = sum((int(x) ^ int(y)).bit_count() if (int(x) ^ int(y)) >= 0 else 64 - (~(int(x) ^ int(y))).bit_count()
                         for x, y in zip(a, b, strict=True))
            assert differ <= len(set(one.tolist()) ^ set(other.tolist()))


def test_chains_are_connected_without_all_pairs(spark):
    words, texts = prose(9, 200).split(), {}
    for i in range(40):  # each text is similar to its neighbours only
        texts[i] = " ".join(words)
        words[5 * i:5 * i + 3] = ["new"] * 3
    assert [x.doc_id for x in near_duplicates.one_of_each_group(documents(spark, texts)).collect()] == [0]


def test_repeated_passages_stay_in_the_first_document_only(spark):
    shared = "\n".join(prose(50 + i, 12) for i in range(30))
    texts = {1: prose(1, 60) + "\n" + shared, 2: "one more line\n" + shared + "\n" + prose(2, 60), 3: prose(3, 60), 4: None}
    out = {r.doc_id: r.text for r in line_chunks.remove_repeated_passages(documents(spark, texts)).collect()}
    assert out[1] == texts[1] and out[3] == texts[3] and out[4] is None
    assert prose(2, 60).split("\n")[2] in out[2]
    assert sum(line in out[2] for line in shared.split("\n")) <= 8
    odd = odd_documents(spark)
    cleaned = line_chunks.remove_repeated_passages(odd)
    assert cleaned.columns == odd.columns and cleaned.count() == 13


def test_short_repeated_passages_are_removed_whole(spark):
    texts, short = {}, {}
    for i in range(60):  # one long line, or two to five short ones
        n = i % 5 + 1
        short[i] = "\n".join(prose(1000 + 10 * i + j, 40 if n == 1 else 8, 40) for j in range(n))
        for copy in (0, 1):
            seed = 5000 + 100 * i + 10 * copy
            texts[2 * i + copy] = "\n".join([prose(seed, 60), short[i], prose(seed + 1, 60)])
    texts[500] = f"Before it. {short[0]}. After it."
    texts[501] = f"Other words stand here. {short[0]}. And here."
    out = {r.doc_id: r.text for r in line_chunks.remove_repeated_passages(documents(spark, texts)).collect()}
    for i in range(60):
        assert out[2 * i] == texts[2 * i]
        assert out[2 * i + 1] == texts[2 * i + 1].replace(short[i] + "\n", "")
    assert out[500] == texts[500] and out[501] == "Other words stand here. And here."


def test_ranges_leave_no_gaps():
    cut = line_chunks.without_ranges
    assert cut(b"a\nb\nc", [(2, 3)]) == b"a\nc" and cut(b"a\nb\n\nc", [(2, 3), (5, 6)]) == b"a"
    assert cut(b"a. b.\nc", [(3, 5)]) == b"a.\nc" and cut(b"a\nb", [(0, 1), (2, 3)]) == b""


def test_rates_meet_the_target_mixture(spark):
    good, bad = lambda i: prose(i, 80), lambda i: " ".join(["awful"] * 8 + prose(i, 72).split())
    docs = documents(spark, {i: bad(i) if i % 3 == 0 else good(i) for i in range(120)} | {500: None})
    labelled = docs.filter("doc_id < 60").select("text", F.when(F.col("doc_id") % 3 == 0, "bad").otherwise("good").alias("domain"))
    rows = mixing.mix(docs, labelled, {"good": 0.9, "bad": 0.1}).collect()
    held_out = [r for r in rows if 60 <= r.doc_id < 500]
    assert sum((r.posterior[1] > 0.5) == (r.doc_id % 3 == 0) for r in held_out) >= 0.95 * len(held_out)
    totals = [sum(r.rate * r.tokens * r.posterior[k] for r in rows) for k in (0, 1)]
    assert abs(totals[1] / sum(totals) - 0.1) < 0.02 and min(r.rate for r in rows) >= 0
    assert mixing.mix(odd_documents(spark), labelled, {"good": 1.0, "bad": 0.0}).count() == 13


def test_rules_then_trust_judge_urls(spark):
    link = '<a href="http://{}/x">'.format
    rows = [(1, "http://A.example.com/en/1", ""), (2, "http://www.example.com/en/?q", ""), (3, "http://x.com", ""),
            (4, "http://bad.net/es/1", ""), (5, "http://friend.org/", link("bad.net") * 3), (6, "http://far.org/#a", ""),
            (7, None, None), (8, "no host", ""), (9, "http://x.com/y", link("liked.org"))]
    rows.append((10, "http://liked.org/z", ""))
    out = {r.page_id: r for r in url_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [out[i].verdict for i in range(1, 11)] == ["block", "allow", "allow", "block", "block", "allow", "allow", "allow",
                                                     "allow", "allow"]
    assert (out[1].host, out[1].path, out[1].rule) == ("a.example.com", "/en/1", "example.com/en/")
    assert (out[7].host, out[7].path, out[7].rule) == ("", "", None) and out[10].trust > 0


def test_few_blocked_pages_do_not_block_a_large_host(spark):
    rows = [(i, f"http://large.net/{'es' if i == 0 else 'news'}/{i}", "") for i in range(50)]
    rows += [(100 + i, f"http://bad.net/{'news' if i == 0 else 'es'}/{i}", "") for i in range(50)]
    out = {r.page_id: r.verdict for r in url_trust.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [i for i in range(50) if out[i] == "block"] == [0]
    assert all(out[100 + i] == "block" for i in range(50))


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    docs = documents(spark, [(i, prose(i % 150, 20)) for i in range(600)] + [(1000 + i, "hot") for i in range(300)])
    rows = sharding.shard_documents(docs).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    assert len(rows) == 900 and sorted(shards) == list(range(16))
    assert {len(s) for s in shards.values()} <= {56, 57}
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    spread = {}
    for r in rows:
        spread.setdefault(r.text_crc32, set()).add(r.shard)
    assert sum(len(s) > 1 for s in spread.values()) <= 30
    assert sharding.shard_documents(odd_documents(spark)).count() == 13


def test_small_groups_stay_whole_beside_a_large_one(spark):
    for large in (40, 700):
        docs = documents(spark, [(i, "hot") for i in range(large)] + [(1000 + i, f"pair {i // 2}") for i in range(900)]
                         + [(2000 + i, f"single {i}") for i in range(400)])
        rows = sharding.shard_documents(docs).collect()
        shards, spread = {}, {}
        for r in rows:
            shards.setdefault(r.shard, []).append(r.slot)
            spread.setdefault(r.text_crc32, set()).add(r.shard)
        assert len(rows) == 1300 + large and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in shards.values())
        assert [len(s) for s in spread.values() if len(s) > 1] == ([] if large == 40 else [6])


def test_groups_are_split_only_when_none_fits_whole():
    taken, loose = sharding.plan({3: 2, 2: 3}, 2)
    assert loose == [0, 0] and {size: sum(n) for size, n in taken.items()} == {3: 2, 2: 3}
    taken, loose = sharding.plan({2: 3}, 2)
    assert sum(loose) == 2 and sum(taken[2]) == 2


def test_model_beats_word_frequencies_on_held_out_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = language_model.score_texts(docs, F.col("doc_id") % 7 == 2).filter("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert language_model.score_texts(odd_documents(spark), F.lit(False)).count() == 13


def test_class_probabilities_add_up_to_one():
    flat = language_model.first_parameters(np.full(language_model.CLASSES, 1 / language_model.CLASSES))
    found = np.exp(language_model.log_probabilities(flat, np.arange(500)))
    assert np.allclose(found.sum(1), 1)
