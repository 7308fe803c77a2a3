"""Byte-pair encoding and decoding of texts, one pass over each text's prefixes.

The usual encoder merges pairs again and again.  This one uses that every
prefix of a word has exactly one encoding, and that an encoding is right as
soon as all its neighbouring tokens are.  So it goes through the word once: at
each place it looks at the tokens that end there and stores the one that may
follow the last token of the prefix before it.  Going back from the end over
the stored tokens gives the ids.  The work grows with the length of the word,
however long it is.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level tokenizers split a text into words.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Outside these characters, letters and numbers depend on the Unicode version, so the tokenizer's own splitter is asked.
UNSETTLED = re.compile(r"[^\x00-\u052f\u2000-\u206f]")

NEVER = 1 << 62
# What an encoder remembers takes about 150 MB at most.
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 400_000
LONGEST_REMEMBERED = 64
# Ids after which a batch of rows is handed on.
BATCH_IDS = 1_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_strings(spec: dict) -> dict[int, bytes]:
    """The bytes of every token of a byte-level tokenizer file, by id."""
    as_byte = byte_characters()
    return {i: bytes(as_byte[c] for c in t) for t, i in spec["model"]["vocab"].items()} | {
        t["id"]: t["content"].encode() for t in spec["added_tokens"]}


def read_file(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


class PrefixEncoder:
    """Token ids of texts for a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        spec = read_file(path)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
                or spec["normalizer"] or model.get("ignore_merges")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.path = path
        vocabulary, self.added = model["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Pair of ids -> rank of its merge, and the parts of each merged token.
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = vocabulary[left], vocabulary[right]
            self.rank[a, b] = rank
            self.parts.setdefault(vocabulary[left + right], (a, b, rank))
        self.endings = ahocorasick.Automaton()
        for i, token in token_strings(spec).items():
            if i not in self.added.values():
                self.endings.add_word(token.decode("latin-1"), (i, len(token)))
        self.endings.make_automaton()
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.added else None
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens at one edge of ``token`` while it is built, smallest first, each with the rank of its next merge."""
        found, rank = [(token, NEVER)], NEVER
        while token in self.parts:
            *parts, rank = self.parts[token]
            token = parts[side]
            found.append((token, rank))
        return found[::-1]

    def follows(self, first: int, second: int) -> bool:
        """Whether the bytes of both tokens in a row are encoded as just these two.

        They are not if, while both are built, a merge across their border
        comes before the merges that use up its two sides.  Of equal merges
        the leftmost comes first.
        """
        known = self.pairs.get((first, second))
        if known is None:
            left, right, i, j, known = self._edge(first, 1), self._edge(second, 0), 0, 0, True
            while True:
                (a, next_a), (b, next_b) = left[i], right[j]
                across = self.rank.get((a, b), NEVER)
                if across < next_a and across <= next_b and across != NEVER:
                    known = False
                    break
                if next_a == next_b == NEVER:
                    break
                if next_a <= next_b:
                    i += 1
                else:
                    j += 1
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            self.pairs[first, second] = known
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word, from the last token of each of its prefixes."""
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        for end, (token, length) in self.endings.iter(word.decode("latin-1")):
            if last[end + 1] is None:
                before = end + 1 - length
                if not before or (last[before] is not None and self.follows(last[before][0], token)):
                    last[end + 1] = (token, length)
        ids, at = [], len(word)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def _learn(self, word: str) -> bytes:
        ids = np.array(self.encode_word(word.encode()), "<i4").tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self.words[word] = ids
        return ids

    @functools.cached_property
    def _splitter(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path).pre_tokenizer

    def _split(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]
        return WORD.findall(text)

    def __call__(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        known, learn = self.words.get, self._learn
        parts = self.added_pattern.split(text) if self.added_pattern else [text]
        return b"".join(
            np.array([self.added[part]], "<i4").tobytes() if i % 2
            else b"".join([known(w) or learn(w) for w in self._split(part)])
            for i, part in enumerate(parts))


@functools.cache
def encoder(path: str) -> PrefixEncoder:
    """One encoder for all tasks of a Python worker, so that they share what it remembers."""
    return PrefixEncoder(path)


@functools.cache
def decoder(path: str) -> dict[int, bytes]:
    """The bytes of every token, read once in each Python worker."""
    return token_strings(read_file(path))


def _lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and its text's token ids, ``ids array<int>``.

    No special tokens are added; one whose string stands in a text becomes its
    id, as the tokenizers library does.  A null or empty text has no ids.
    Null and repeated ids and repeated rows are kept as they are, other columns
    are ignored, and an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer_path)
        for batch in batches:
            ids, first, held = [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                ids.append(ids_of(text.as_py() or ""))
                held += len(ids[-1]) // 4
                if held >= BATCH_IDS or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first:row], _lists(ids)], names=["doc_id", "ids"])
                    ids, first, held = [], row, 0

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids`` with the ``text`` that the ids stand for; special tokens give their strings.

    Null ids count as none.  Bytes that are not UTF-8, which ids of a cut text
    may end in, become replacement characters.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = decoder(tokenizer_path).__getitem__
        for batch in batches:
            texts = [b"".join(map(bytes_of, ids.values.to_numpy().tolist() if ids.is_valid else ())).decode(errors="replace")
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text that they decode to."""
    path = tokenizer_path or default_tokenizer()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode_ids(encode_texts(docs, path), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
