import random
from collections import Counter

from reconspark.llm import repeated_strings
from reconspark.llm.repeated_strings import remove_repeated_strings

from .corpus import documents, odd_documents, prose


def expected(texts):
    data = {i: (t or "").encode() for i, t in texts}
    counts = Counter(d[i:i + 400] for d in data.values() for i in range(len(d) - 399))
    out = {}
    for doc_id, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if counts[d[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        out[doc_id] = bytes(b for b, g in zip(d, gone) if not g)
    return out


def test_removal_matches_brute_force(spark):
    r = random.Random(5)
    texts = [(i, prose(i, r.randint(20, 300))) for i in range(40)]
    shared = [prose(100 + i, 90) for i in range(4)]
    for i in range(40, 80):
        a, b = prose(i, r.randint(0, 60)), prose(200 + i, r.randint(0, 60))
        passage = shared[i % 4]
        cut = r.randint(0, len(passage) // 2)
        texts.append((i, a + passage[cut:cut + r.randint(380, 520)] + b))
    texts += [(90, texts[3][1]), (91, texts[3][1]), (92, "ab" * 500), (93, "é" * 450), (94, shared[0] + "x" + shared[0]),
              (95, shared[1][:399]), (96, texts[50][1].replace("a", "A", 3)), (97, None), (98, "")]
    want = expected(texts)
    got = {x.doc_id: x for x in remove_repeated_strings(documents(spark, texts)).collect()}
    assert {i: bytes(x.kept) for i, x in got.items()} == want
    for i, x in got.items():
        assert sum(s.end - s.start for s in x.spans) == x.n_bytes - len(want[i])
        assert all(a.end < b.start for a, b in zip(x.spans, x.spans[1:]))


def test_odd_rows(spark):
    assert remove_repeated_strings(odd_documents(spark)).count() == 13
    assert remove_repeated_strings(odd_documents(spark).limit(0)).count() == 0


def test_a_passage_in_very_many_surroundings(spark, monkeypatch):
    """One made-up passage between texts that differ, more often than one task compares, and texts that repeat themselves."""
    monkeypatch.setattr(repeated_strings, "BUCKET_STRETCHES", 5)
    passage, phrase = prose(1, 90)[:430], "so it is. "
    texts = [(i, prose(10 + i, 30) + passage[i % 3:] + prose(100 + i, 30)) for i in range(40)]
    texts += [(50 + i, prose(200 + i, 20) + phrase * (60 + i)) for i in range(10)]
    got = {x.doc_id: bytes(x.kept) for x in remove_repeated_strings(documents(spark, texts)).collect()}
    assert got == expected(texts)


def test_rows_follow_the_different_stretches_of_a_text():
    """A text that says one made-up phrase over and over adds few rows, however long it is."""
    short, long = (repeated_strings.text_stretches(b"so it is. " * n) for n in (100, 10_000))
    assert len(long[0]) <= len(short[0]) + 2 < 20
