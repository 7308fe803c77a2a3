"""Removal of passages that are repeated anywhere in a corpus.

A passage is a run of whole sentences or lines: two lines with a word at
least, or ``LEAST_BYTES`` bytes.  For every sentence the shortest run of that
size that begins with it and the shortest that ends with it are looked up in
all other texts, and so is every pair of short lines.  Which runs these are
depends on their own text only, and together they cover all of a shared
passage, however short it is and whatever stands around it.  Runs are equal
when the 128-bit BLAKE2 digests of their bytes are.  A repeated run stays in
the first document that has it and is removed from all others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reconspark.llm.staging import staged

# A run within fewer than two lines is a passage from this size on, some 17 English words.
LEAST_BYTES = 100

LINE_END = re.compile(rb"\n")
# A line's end, a full stop before white space, or a full stop of a script without spaces.
SENTENCE_END = re.compile(rb"\n|\.[ \t]+|![ \t]+|\?[ \t]+|\xe3\x80\x82|\xef\xbc\x81|\xef\xbc\x9f")
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]")


def _units(text: bytes, end: re.Pattern) -> list[tuple[int, int]]:
    """Ranges between the matches of ``end`` that hold a word."""
    found, start = [], 0
    for stop in end.finditer(text):
        last = stop.start() + len(stop[0].rstrip())
        if WORD.search(text, start, last):
            found.append((start, last))
        start = stop.end()
    if WORD.search(text, start):
        found.append((start, len(text)))
    return found


def passages(text: bytes, least: int = LEAST_BYTES) -> list[tuple[int, int]]:
    """Ranges of the runs of ``text`` to look up elsewhere, in order."""
    lines = _units(text, LINE_END)
    runs = {(a, d) for (a, _), (_, d) in zip(lines, lines[1:]) if d - a < least}
    units, first = _units(text, SENTENCE_END), 0
    for start, end in units:
        # The runs that begin with the units before this one's shortest run, and end here for the first time.
        while end - units[first][0] >= least:
            runs.add((units[first][0], end))
            first += 1
            if units[first - 1][0] == start:
                break
        if first and end - units[first - 1][0] >= least:
            runs.add((units[first - 1][0], end))
    return sorted(runs)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranks, keys, places, again, digests = [], [], [], [], []
        for rank, key, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            text, kept = text.encode(), {}
            for start, end in passages(text):
                digest = blake2b(text[start:end], digest_size=16).digest()
                # A run that overlaps the one before it, as in a line said three times, is no repeat of it.
                again.append(kept.setdefault(digest, end) <= start)
                places.append((start, end))
                digests.append(digest)
            ranks += [rank] * (len(places) - len(ranks))
            keys += [key] * (len(places) - len(keys))
        ends = np.array(places, np.int32).reshape(-1, 2)
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ranks, pa.int64()), pa.array(keys, pa.int64()), pa.array(ends[:, 0]), pa.array(ends[:, 1]),
             pa.array(again, pa.bool_()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
            names=["rank", "text_key", "first", "last", "again", "digest", "digest_end"])


def without_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """``text`` without the given ranges, the white space between them, and the ends of lines left empty."""
    merged = []
    for start, end in sorted(ranges):
        if merged and (start <= merged[-1][1] or text[merged[-1][1]:start].isspace()):
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    kept, at = [], 0
    for start, end in merged:
        while text[end:end + 1] in (b" ", b"\t"):
            end += 1
        if start == 0 or text[start - 1:start] == b"\n":
            if end < len(text):
                end += text[end:end + 1] == b"\n"
            else:
                start = max(start - 1, 0)
        elif text[end:end + 1] in (b"", b"\n"):
            start = len(text[:start].rstrip(b" \t"))
        kept.append(text[at:start])
        at = end
    return b"".join(kept) + text[at:]


@F.pandas_udf(StringType())
def without_passages(texts, removed):
    """Texts without the given ranges of bytes, each written as first byte and byte after the last."""
    import pandas as pd

    return pd.Series([t if r is None or t is None else
                      without_ranges(t.encode(), [(x["first"], x["last"]) for x in r]).decode()
                      for t, r in zip(texts, removed)], dtype=object)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of ``text_col``; all rows and columns stay.

    The document with the smallest id keeps a passage, at its first place
    there; a null id comes last.  A document left with nothing has an empty
    text.  Rows that repeat both id and text count as one document.  Null
    texts stay null.
    """
    clean = F.coalesce(F.col(text_col), F.lit(""))
    rank, key = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)), F.xxhash64(clean)
    runs = staged(
        docs.select(rank.alias("rank"), key.alias("text_key"), clean.alias("text"))
        .mapInArrow(_cut, "rank long, text_key long, first int, last int, again boolean, digest long, digest_end long"),
        "passages")
    repeated = staged(
        runs.groupBy("digest", "digest_end")
        .agg(F.min("rank").alias("owner"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"),
        "repeated-passages")
    removed = staged(
        runs.join(repeated, ["digest", "digest_end"])
        .filter("again or rank <> owner")
        .groupBy("rank", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("removed")),
        "removed-passages")
    # A document travels as one column, so that its own columns may have any names.
    joined = docs.select(rank.alias("rank"), key.alias("text_key"), F.struct("*").alias("doc")).join(
        removed, ["rank", "text_key"], "left")
    text = without_passages(F.col("doc")[text_col], F.col("removed"))
    return joined.select(*(text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with repeated passages removed."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
