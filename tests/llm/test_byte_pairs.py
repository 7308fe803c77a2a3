import hashlib
import random

import pytest
from tokenizers import Tokenizer

from reconspark.llm.byte_pairs import PrefixEncoder, decode_ids, decoder, default_tokenizer, document_encodings, encode_texts

from .corpus import documents, odd_documents, prose


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_words_equal_the_merging_encoder(tokenizer):
    encoder, r = PrefixEncoder(default_tokenizer()), random.Random(5)
    tokens = [t for t in decoder(default_tokenizer()).values() if t.isalpha()]
    words = ["".join(r.choice("aeioubtnsr") for _ in range(r.randint(1, 30))) for _ in range(3000)]
    words += [b"".join(r.choices(tokens, k=r.randint(2, 5))).decode() for _ in range(3000)]
    words += [c * n for c in "aeg=-" for n in range(1, 80)] + ["ab" * 40, "the" * 40, "x" * 20_000]
    for word in words:
        assert encoder.encode_word(word.encode()) == tokenizer.encode(word, add_special_tokens=False).ids


def test_every_common_character_splits_like_the_library(tokenizer):
    encoder = PrefixEncoder(default_tokenizer())
    for code in (*range(0x530), *range(0x2000, 0x2070), *range(0x530, 0xD800, 37), *range(0xE000, 0x30000, 211)):
        text = "a{0}1{0}!{0}{0}b".format(chr(code))
        assert encoder._split(text) == [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def test_texts_equal_the_library(spark, tokenizer):
    texts = {i: prose(i, 200) for i in range(20)}
    texts |= {50: "It's  1234\t\n\n  <|endoftext|> we'll<|endoftext|><|endoftext|>", 51: "漢字 ՘x࢏ 𐵀 “quoted” — é́",
              52: " ", 53: "\r\n \x1c\x85  end  ", 54: "<|endoftext|", 55: "👩‍👩‍👧‍👦🏽" * 5}
    rows = decode_ids(encode_texts(documents(spark, texts), default_tokenizer()), default_tokenizer()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.text == texts[r.doc_id] == tokenizer.decode(r.ids, skip_special_tokens=False)


def test_given_documents(spark, data_root, tokenizer):
    texts = dict(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect())
    rows = document_encodings(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    texts = sorted((r.text or "") for r in docs.collect())
    path = default_tokenizer()
    assert sorted(r.text for r in decode_ids(encode_texts(docs, path), path).collect()) == texts
    assert decode_ids(encode_texts(docs.limit(0), path), path).count() == 0


def test_cut_ids_decode_like_the_library(spark, tokenizer):
    ids = tokenizer.encode("漢字é", add_special_tokens=False).ids
    cut = spark.createDataFrame([(i, ids[i:j]) for i in range(len(ids)) for j in range(i, len(ids))] + [(99, None)],
                                "doc_id long, ids array<int>")
    for r in decode_ids(cut, default_tokenizer()).collect():
        assert r.text == tokenizer.decode(r.ids or [], skip_special_tokens=False)
