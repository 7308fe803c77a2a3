"""Removal of byte strings that are repeated anywhere in a corpus, as a suffix array would find them.

A byte goes when a string of 400 bytes that covers it also starts elsewhere.
Sorting every suffix of a corpus would take many times its size, so a cover
sample comes first: of the shorter strings inside each 400-byte string the one
with the least hash, about one position in a hundred.  Equal 400-byte strings
have equal samples at equal places.  The strings that share a sample lie in one
stretch of text around it.

A stretch that occurs twice is repeated as a whole, and its text need not be
moved to know that.  Only where a sample lies in different stretches are their
strings compared, each different stretch once.  These are dealt out into one
bucket per sample; the strings of a crowded bucket are dealt out one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconspark.llm.hashing import range_hashes, window_hashes
from reconspark.llm.staging import staged

LENGTH = 400
SAMPLE = 200
SEGMENT = 1 << 21
PLACE = np.uint64((1 << 24) - 1)
# Different stretches of text around one sample that a task compares at once.
BUCKET_STRETCHES = 10_000


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    full[:len(values)] = values
    rows = full.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def cover_sample(text: bytes, length: int = LENGTH, sample: int = SAMPLE) -> list[np.ndarray]:
    """Samples of a text: hashes of each and of its stretch, and the first and last start of the strings in that."""
    parts = []
    for base in range(0, max(len(text) - length + 1, 0), SEGMENT):
        data = np.frombuffer(text, np.uint8, min(SEGMENT + length - 1, len(text) - base), base)
        hashes = window_hashes(data, sample)
        # The leftmost of equal values is the least, as places fill the low bits.
        least = sliding_least(hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64), length - sample + 1) & PLACE
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.concatenate([first[1:], [len(least)]]) - 1
        parts.append((hashes[least[first].astype(np.int64)].view(np.int64),
                      range_hashes(data, first, last + length).view(np.int64), first + base, last + base))
    return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 4


def text_stretches(text: bytes) -> list[np.ndarray]:
    """Each different stretch of a text once: sample, stretch, first, last, and how often it occurs there.

    Stretches that occur more than once follow as the ranges they cover
    together, with 0 occurrences, so a text that repeats itself adds few rows.
    """
    sample, stretch, first, last = cover_sample(text)
    _, at, kind, n = np.unique(stretch, return_index=True, return_inverse=True, return_counts=True)
    a, z = first[n[kind] > 1], last[n[kind] > 1]
    begins = np.flatnonzero(np.concatenate([[True], a[1:] > z[:-1] + 1])) if len(a) else np.zeros(0, np.int64)
    ends = np.concatenate([begins[1:], [len(a)]])[:len(begins)] - 1
    none = np.zeros(len(begins), np.int64)
    return [np.concatenate(c) for c in ((sample[at], none), (stretch[at], none), (first[at], a[begins]),
                                        (last[at], z[ends]), (n, none))]


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(key, text_stretches(text.as_py().encode()))
                 for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)]
        if found:
            keys = np.repeat(np.array([k for k, _ in found], np.int64), [len(f[0]) for _, f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), *(pa.array(np.concatenate(c)) for c in zip(*(f for _, f in found), strict=True))],
                names=["text_key", "sample", "stretch", "first", "last", "n"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"sample": pa.int64(), "crowded": pa.bool_(), "text_key": pa.int64(), "start": pa.int64(), "bytes": pa.binary()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())],
                                          names=[*kinds])

    rows: list[tuple] = []
    for batch in batches:
        for key, text, places in zip(*(batch.column(i) for i in range(3)), strict=True):
            data = text.as_py().encode()
            rows += [(p["sample"], p["crowded"], key.as_py(), p["first"], data[p["first"]:p["last"] + LENGTH])
                     for p in places.as_py() if p["crowded"] is not None]
            if len(rows) > 5000:
                yield batch_of(rows)
                rows = []
    yield batch_of(rows)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, start, data in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            hashes = window_hashes(np.frombuffer(data, np.uint8), LENGTH).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array(np.full(len(hashes), key)), pa.array(start + np.arange(len(hashes)))],
                names=["string", "text_key", "start"])


def repeated_in_bucket(bucket: list[tuple[int, int, bytes]]) -> list[tuple[int, int, int]]:
    """Text key and first and last start of the strings that are in the bucket twice or more.

    ``bucket`` has text keys, starts and stretches of text.
    """
    strings = np.array([len(b) for _, _, b in bucket]) - LENGTH + 1
    owner = np.repeat(np.arange(len(bucket)), strings)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    hashes = np.concatenate([window_hashes(np.frombuffer(b, np.uint8), LENGTH) for _, _, b in bucket])
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    twice = np.zeros(len(owner), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    if not len(at):
        return []
    begins = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(owner[at]) > 0)])
    firsts, lasts = at[begins], at[np.concatenate([begins[1:], [True]])]
    return [(bucket[owner[a]][0], bucket[owner[a]][1] + int(within[a]), bucket[owner[a]][1] + int(within[b]))
            for a, b in zip(firsts, lasts, strict=True)]


def _compared_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def done(bucket: list) -> Iterator[pa.RecordBatch]:
        if len(bucket) > 1 and (found := repeated_in_bucket(bucket)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)],
                                             names=["text_key", "first", "last"])

    name, bucket = None, []
    for batch in batches:
        for sample, *stretch in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if name != sample:
                yield from done(bucket)
                name, bucket = sample, []
            bucket.append(stretch)
    yield from done(bucket)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for text, places, ranges in zip(*(batch.column(c) for c in ("text", "places", "ranges")), strict=True):
            data, found, rest, at = text.as_py().encode(), [], [], 0
            repeated = [p for p in places.as_py() if p["crowded"] is None] + (ranges.as_py() or [])
            for r in sorted(repeated, key=lambda r: r["first"]):
                first, end = r["first"], r["last"] + LENGTH
                if found and first <= found[-1][1]:
                    found[-1][1] = max(found[-1][1], end)
                else:
                    found.append([first, end])
            for first, end in found:
                rest.append(data[at:first])
                at = end
            spans.append([{"start": a, "end": b} for a, b in found])
            kept.append(b"".join([*rest, data[at:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key"), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())], names=["text_key", "spans", "kept"])


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_key, text`` of every row; a null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def changed_texts(texts: DataFrame) -> DataFrame:
    """``text_key, spans, kept`` of each different text that loses something.

    ``texts`` is from ``keyed``.  A text that occurs twice goes as a whole and
    is not looked into, but still takes part once as a partner for others.
    """
    long = texts.filter(F.octet_length("text") >= LENGTH)
    counts = long.groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"),
        F.max(F.octet_length("text")).cast("long").alias("size"))
    counts = staged(counts, "text-counts")
    samples = staged(long.select("text_key", "text").mapInArrow(
        _samples, "text_key long, sample long, stretch long, first long, last long, n long"), "cover-samples")
    met = (samples.filter("n > 0").groupBy("sample")
           .agg(F.min("stretch").alias("a"), F.max("stretch").alias("b"), F.sum("n").alias("times"))
           .filter("times > 1").select("sample", (F.col("a") < F.col("b")).alias("mixed")))
    found = staged(samples.filter("n > 0").join(met, "sample"), "repeated-samples")
    # Each different stretch around a sample that has several, at one of the places where it occurs.
    mixed = staged(
        found.filter("mixed").groupBy("sample", "stretch")
        .agg(F.sum("n").alias("times"), F.min(F.struct("text_key", "first", "last")).alias("one"))
        .withColumn("crowded", F.count(F.lit(1)).over(Window.partitionBy("sample")) > BUCKET_STRETCHES), "mixed-stretches")
    place = ("text_key", "first", "last")
    repeated = (
        found.filter("NOT mixed").select(*place)
        .union(found.filter("mixed").join(mixed.filter("times > 1"), ["sample", "stretch"], "left_semi").select(*place))
        .union(samples.filter("n = 0").select(*place)))
    places = (
        repeated.withColumns({"sample": F.lit(None).cast("long"), "crowded": F.lit(None).cast("boolean")})
        .union(mixed.select("one.*", "sample", "crowded"))
        .groupBy("text_key").agg(F.collect_set(F.struct("first", "last", "sample", "crowded")).alias("places"))
        .join(counts, "text_key").select("text_key", "places", "first_id", "copies"))
    suspects = staged(
        long.join(places, "text_key").filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("text_key", "text", "places", "copies").dropDuplicates(["text_key"]), "suspect-texts")
    stretches = staged(
        suspects.filter(F.exists("places", lambda p: p["crowded"].isNotNull())).select("text_key", "text", "places")
        .mapInArrow(_stretches, "sample long, crowded boolean, text_key long, start long, bytes binary"), "stretches")
    compared = (
        stretches.filter("NOT crowded").select("sample", "text_key", "start", "bytes")
        .repartition("sample").sortWithinPartitions("sample", "text_key", "start")
        .mapInArrow(_compared_buckets, "text_key long, first long, last long"))
    alike = (
        stretches.filter("crowded").select("text_key", "start", "bytes")
        .mapInArrow(_strings, "string long, text_key long, start long")
        .withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("string"))).filter("times > 1")
        .select("text_key", F.col("start").alias("first"), F.col("start").alias("last")))
    ranges = compared.union(alike).groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    partly = (suspects.filter("copies = 1").select("text_key", "text", "places").join(ranges, "text_key", "left")
              .mapInArrow(_without, "text_key long, spans array<struct<start: long, end: long>>, kept binary")
              .filter(F.size("spans") > 0))
    whole = counts.filter("copies > 1").select(
        "text_key", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))).alias("spans"),
        F.lit(b"").alias("kept"))
    return staged(partly.union(whole), "changed-texts")


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` of every row: removed byte ranges, and the bytes that stay.

    Texts are taken as UTF-8, a null one as empty; no string crosses the end of
    a text, and texts under 400 bytes stay whole.  Every occurrence goes, the
    first included.  Repeated rows are copies of each other.  Other columns are
    ignored.
    """
    texts = keyed(docs, id_col, text_col)
    return texts.join(changed_texts(texts), "text_key", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("kept", F.col("text").cast("binary")).alias("kept"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, number of removed bytes and spans, and checksum of what stays, of every document.

    Texts that stay whole are summed up where they are read and not moved.
    """
    texts = keyed(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    changed = changed_texts(texts).select(
        "text_key", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("sha256"))
    whole = texts.select("doc_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"),
                         F.sha2(F.col("text").cast("binary"), 256).alias("whole_sha256"))
    none = F.lit(0).cast("long")
    return whole.join(changed, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("sha256", "whole_sha256").alias("kept_sha256"))
