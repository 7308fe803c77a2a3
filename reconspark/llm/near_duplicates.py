"""Similarity join of documents on their word n-grams, by MinHash banding.

Two documents are linked when the Jaccard similarity of their sets of
five-word n-grams is 0.8 or more.  Signatures are cut into bands; documents
that agree in a band are candidates, and each candidate pair is verified on
the full n-gram sets.  Equal texts are one class from the start, so copies are
never paired with each other.  Candidates only have to connect the texts of a
class; its links are then counted among all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.llm.hashing import mixed, word_hashes
from reconspark.llm.staging import staged

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
HASH_FUNCTIONS = 256
# Comparisons per text and band that are made outright; while more are left, texts meet leaders first.
OUTRIGHT = 8
LEADER_ROUNDS = 8
SKETCH_WORDS = 8
# N-grams that a task holds of each side while it counts links; a class with more is compared part by part.
PART_GRAMS = 1 << 20


def choose_bands(similarity: float, recall: float, hash_functions: int = HASH_FUNCTIONS) -> tuple[int, int]:
    """Bands and rows per band: the most rows with which pairs at ``similarity`` are found at ``recall``."""
    for rows in range(32, 0, -1):
        agree = similarity ** rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-agree)) if agree < 1 else 1
        if bands * rows <= hash_functions:
            return bands, rows
    raise ValueError("the recall needs more hash functions")


def ngram_hashes(text: str, n: int = WORDS) -> np.ndarray:
    """The set of the text's word n-grams as sorted hashes; a shorter text is one n-gram, an empty one none."""
    words = word_hashes(text.encode())
    if not len(words):
        return words
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        grams = mixed(grams + words[i:len(words) - n + 1 + i])
    return np.unique(grams)


def band_hashes(grams: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One row of ``bands`` hashes for each nonempty n-gram set."""
    seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32)
    sizes = np.array([len(g) for g in grams])
    low = np.concatenate(grams).astype(np.uint32)
    starts = np.cumsum(sizes) - sizes
    out = np.zeros((len(grams), bands), np.uint64)
    for i in range(bands * rows):
        least = np.minimum.reduceat(low * (seeds[2 * i] | np.uint32(1)) + seeds[2 * i + 1], starts)
        band = i // rows
        out[:, band] = mixed(out[:, band] + least + np.uint64(i + 1))
    return out


def parity_sketches(grams: list[np.ndarray], words: int = SKETCH_WORDS) -> np.ndarray:
    """``words`` 64-bit numbers for each set: whether an odd number of its n-grams falls on each bit.

    Only n-grams that one of two sets lacks can make their sketches differ, so
    two sets differ in as many n-grams at least as their sketches do in bits.
    """
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    bits = 64 * words
    place = owner * bits + (np.concatenate(grams) >> np.uint64(32)).astype(np.int64) % bits
    odd = (np.bincount(place, minlength=len(grams) * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(len(grams), words)


def may_be_similar(one: str, other: str, similarity: float) -> Column:
    """False only for two texts (structs with ``grams`` and ``sketch``) that cannot reach ``similarity``."""
    differ = sum(F.bit_count(F.col(f"{one}.sketch.w{i}").bitwiseXOR(F.col(f"{other}.sketch.w{i}")))
                 for i in range(SKETCH_WORDS))
    total = F.col(f"{one}.grams") + F.col(f"{other}.grams")
    # Sets of ``total`` n-grams together that differ in ``d`` of them have similarity (total - d) / (total + d).
    return differ * (1 + similarity) <= total * (1 - similarity) + 1e-6


def _signatures(bands: int, rows: int, per_batch: int = 400_000):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(ids: list, keys: list, grams: list[np.ndarray]) -> pa.RecordBatch:
            found = band_hashes(grams, bands, rows).view(np.int64)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(ids) + 1, dtype=np.int32) * bands), pa.array(found.ravel()))
            sizes = pa.array([len(g) for g in grams], pa.int64())
            sketch = pa.StructArray.from_arrays([pa.array(w) for w in parity_sketches(grams).T.copy()],
                                                [f"w{i}" for i in range(SKETCH_WORDS)])
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), lists, sizes, sketch],
                names=["doc_id", "text_key", "bands", "grams", "sketch"])

        ids, keys, grams, n = [], [], [], 0
        for batch in batches:
            for doc_id, key, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                found = ngram_hashes(text.as_py())
                if len(found):
                    ids.append(doc_id.as_py())
                    keys.append(key.as_py())
                    grams.append(found)
                    n += len(found)
                if n > per_batch:
                    yield flush(ids, keys, grams)
                    ids, keys, grams, n = [], [], [], 0
        if ids:
            yield flush(ids, keys, grams)

    return sign


def _ngram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [ngram_hashes(t.as_py()).tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("text_key"), pa.array(sets, pa.binary())],
                                         names=["text_key", "grams"])


def _verified(similarity: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left_grams"), batch.column("right_grams"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= similarity * (len(both) - shared))
            yield batch.select(["left", "right"]).filter(pa.array(keep, pa.bool_()))

    return verify


def signatures(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id, text_key, bands, grams, sketch``: band hashes, n-gram count and parity sketch of each text with a word."""
    n_bands, rows = choose_bands(similarity, recall)
    words = ", ".join(f"w{i}: long" for i in range(SKETCH_WORDS))
    return staged(docs.select("doc_id", "text_key", "text").mapInArrow(
        _signatures(n_bands, rows),
        f"doc_id long, text_key long, bands array<long>, grams long, sketch struct<{words}>"), "signatures")


def shared_bands(signed: DataFrame) -> DataFrame:
    """``band, text_key, n``: bands in which ``n`` different texts agree."""
    banded = signed.groupBy("text_key").agg(F.any_value("bands").alias("bands")).select(
        "text_key", F.explode("bands").alias("band"))
    # Only bands that several texts share go on to the join.
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return staged(banded.join(shared, "band"), "shared-bands")


def verified_pairs(docs: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those of ``pairs`` (``left, right``) whose whole n-gram sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("left", "right")).alias("text_key")).distinct()
    sets = staged(
        docs.join(wanted, "text_key").select("text_key", "text").mapInArrow(_ngram_sets, "text_key long, grams binary")
        .dropDuplicates(["text_key"]), "ngram-sets")
    return staged(
        pairs.join(sets.select(F.col("text_key").alias("left"), F.col("grams").alias("left_grams")), "left")
        .join(sets.select(F.col("text_key").alias("right"), F.col("grams").alias("right_grams")), "right")
        .mapInArrow(_verified(similarity), "left long, right long"), "similar-pairs")


def connecting_pairs(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Pairs ``left < right`` of similar texts that connect the same texts as all such pairs do, without making all.

    ``docs`` has ``doc_id, text_key, text``.  Different texts only: equal ones
    share a key.

    In every round the texts outside a band's largest group are compared with
    two leaders: one text of that group and one from outside.  The first
    leaders are the texts that meet most others in their bands, so most of a
    large group of near copies is connected at once; later ones are drawn by a
    hash.  Pairs inside a connected group need no check.  Once few comparisons
    are left, or leaders connect few texts, the texts outside the largest group
    are compared with all texts of other groups, so no connection is missed.
    Sketches rule out most pairs that are not similar before they become rows.
    """
    signed = signatures(docs, similarity, recall)
    met = shared_bands(signed)
    reach = met.groupBy("text_key").agg(F.sum("n").alias("reach"))
    sketches = signed.select("text_key", "grams", "sketch").join(reach, "text_key").dropDuplicates(["text_key"])
    texts = staged(met.select("band", "text_key").join(sketches, "text_key").select(
        "band", "reach", F.struct("text_key", "grams", "sketch").alias("text")), "banded-texts")
    placed, found = texts.withColumn("root", F.col("text.text_key")), None
    ordered = (F.least("text.text_key", "other.text_key").alias("left"),
               F.greatest("text.text_key", "other.text_key").alias("right"))
    near = may_be_similar("text", "other", similarity)
    for step in range(LEADER_ROUNDS):
        turn = F.col("reach") if step == 0 else F.xxhash64("text.text_key", F.lit(step))
        groups = placed.groupBy("band", "root").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.struct(turn.alias("turn"), "text")).alias("leader"))
        bands = groups.groupBy("band").agg(F.max(F.struct("n", "leader", "root")).alias("main"),
                                           F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"))
        apart = staged(placed.join(bands.filter("groups > 1").select("band", "main", "n"), "band")
                       .filter("root <> main.root")
                       .select("band", "text", "root", "n", F.col("main.leader.text").alias("other"), turn.alias("turn")),
                       "texts-apart")
        left = apart.agg(F.count(F.lit(1)), F.sum("n")).first()
        if (left[1] or 0) <= OUTRIGHT * left[0]:
            break
        outside = apart.groupBy("band").agg(F.max(F.struct("turn", "text", "root")).alias("leader"))
        with_outside = (apart.drop("other").join(outside, "band").filter("root <> leader.root")
                        .select("text", F.col("leader.text").alias("other")))
        pairs = staged(apart.select("text", "other").union(with_outside).filter(near).select(*ordered).distinct(),
                       "leader-pairs")
        if pairs.count() * OUTRIGHT < left[0]:
            break
        more = verified_pairs(docs, pairs, similarity)
        found = more if found is None else found.union(more)
        placed = staged(texts.join(connected(found), F.col("text.text_key") == F.col("text_key"), "left")
                        .select("band", "reach", "text", F.coalesce("root", "text.text_key").alias("root")), "grouped-bands")
    others = placed.select("band", F.col("text").alias("other"), F.col("root").alias("other_root"))
    rest = staged(apart.select("band", "text", "root").join(others, "band")
                  .filter((F.col("root") != F.col("other_root")) & near).select(*ordered).distinct(), "rest-pairs")
    last = verified_pairs(docs, rest, similarity)
    return last if found is None else found.union(last)


def connected(pairs: DataFrame) -> DataFrame:
    """``text_key, root`` for every key in ``pairs``: the smallest key it is connected to.

    Each step hands the smallest root among a key's neighbours on and then
    jumps to that root's own root, so long chains shorten quickly.
    """
    edges = staged(pairs.select("left", "right").union(pairs.select("right", "left")), "edges")
    roots = edges.groupBy(F.col("left").alias("text_key")).agg(F.least("left", F.min("right")).alias("root"))
    changed = 1
    while changed:
        roots = staged(roots, "roots")
        near = (edges.join(roots, edges["right"] == roots["text_key"])
                .groupBy("left").agg(F.min("root").alias("near")))
        lower = (roots.join(near, roots["text_key"] == near["left"])
                 .select("text_key", F.col("root").alias("before"), F.least("root", "near").alias("root")))
        jump = roots.select(F.col("text_key").alias("root"), F.col("root").alias("next"))
        stepped = staged(lower.join(jump, "root", "left")
                         .select("text_key", "before", F.least("root", "next").alias("root")), "root-steps")
        changed = stepped.filter("root < before").count()
        roots = stepped.select("text_key", "root")
    return roots


def links_between(left: list[np.ndarray], right: list[np.ndarray] | None, similarity: float) -> np.ndarray:
    """How many similar sets each n-gram set has on the other side, or among ``left`` itself where ``right`` is None.

    Both sides are ordered by size, so that sets of too different a size are not compared.
    """
    grams = left + (right or [])
    sizes = np.array([len(g) for g in grams])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(grams), return_inverse=True)[1]
    held, links = np.zeros(codes.max() + 1, np.uint8), np.zeros(len(grams), np.int64)
    for i in range(len(left)):
        first = i + 1 if right is None else len(left)
        near = np.searchsorted(sizes[first:], [sizes[i] * similarity - 1, sizes[i] / similarity + 1]) + first
        if near[0] == near[1]:
            continue
        others, own = slice(*near), codes[starts[i]:starts[i] + sizes[i]]
        held[own] = 1
        found = held[codes[starts[near[0]]:starts[near[1] - 1] + sizes[near[1] - 1]]]
        shared = np.add.reduceat(found, starts[others] - starts[near[0]], dtype=np.int64)
        held[own] = 0
        similar = shared >= similarity * (sizes[i] + sizes[others] - shared)
        links[i] += similar.sum()
        links[others] += similar
    return links


def _links(similarity: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                names = zip(*(batch.column(c).to_pylist() for c in ("root", "one", "two", "part", "text_key")), strict=True)
                for name, grams in zip(names, batch.column("grams"), strict=True):
                    yield *name, np.frombuffer(grams.as_buffer(), np.uint64)

        for (_, one, two), block in groupby(rows(), key=lambda r: r[:3]):
            block = sorted(block, key=lambda r: (r[3], len(r[5])))
            sides = [[r[5] for r in block if r[3] == part] for part in (one, two)]
            if sides[0] and sides[1]:
                links = links_between(sides[0], None if one == two else sides[1], similarity)
                yield pa.RecordBatch.from_arrays([pa.array([r[4] for r in block], pa.int64()), pa.array(links)],
                                                 names=["text_key", "n_links"])

    return count


def link_counts(docs: DataFrame, classes: DataFrame, similarity: float = SIMILARITY,
                part_grams: int = PART_GRAMS) -> DataFrame:
    """``text_key, n_links``: the number of texts that each text of ``classes`` (``text_key, root``) is similar to.

    Similar texts share a class, so each text is compared with all others of its
    own, on the whole n-gram sets.  Pairs are counted where they are compared and
    never become rows.  A large class is dealt out in parts, and a task
    compares two parts at a time.
    """
    sets = staged(
        docs.join(classes, "text_key").select("text_key", "text").mapInArrow(_ngram_sets, "text_key long, grams binary")
        .dropDuplicates(["text_key"]).join(classes, "text_key"), "class-sets")
    parts = sets.groupBy("root").agg(F.ceil(F.sum(F.octet_length("grams") / 8) / part_grams).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int")
    blocks = (
        sets.join(parts, "root").withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("root", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
                "part", "text_key", "grams")
        .repartition("root", "one", "two").sortWithinPartitions("root", "one", "two"))
    return blocks.mapInArrow(_links(similarity), "text_key long, n_links long").groupBy("text_key").agg(
        F.sum("n_links").alias("n_links"))


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def grouped_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, n_links, class_size, text_id, linked_id, text_key`` of every row.

    ``class_id`` is the smallest id among all documents connected by links or
    equal texts, ``text_id`` the smallest id with the same text, ``n_links`` the
    number of different texts that are similar to this one, and ``linked_id``
    the id of one of them (null where there is none).
    A text under five words is one n-gram; null, empty and blank texts have
    none and are linked to equal texts only.  Rows with a null id are grouped
    too, and name a class only when no other row can.
    """
    texts = keyed(docs, id_col, text_col)
    pairs = staged(connecting_pairs(texts, similarity), "connecting-pairs")
    roots = staged(connected(pairs), "connected-texts")
    by_text = staged(texts.groupBy("text_key").agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies")),
                     "different-texts")
    partners = (pairs.select(F.col("left").alias("text_key"), F.col("right").alias("partner"))
                .union(pairs.select("right", "left")).groupBy("text_key").agg(F.min("partner").alias("partner")))
    linked = partners.join(by_text.select(F.col("text_key").alias("partner"), F.col("text_id").alias("linked_id")), "partner")
    placed = staged(
        by_text.join(roots, "text_key", "left").join(linked.drop("partner"), "text_key", "left")
        .join(link_counts(texts, roots, similarity), "text_key", "left")
        .withColumns({"root": F.coalesce("root", "text_key"), "n_links": F.coalesce("n_links", F.lit(0))}), "text-classes")
    classes = placed.groupBy("root").agg(F.min("text_id").alias("class_id"), F.sum("copies").alias("class_size"))
    named = placed.join(classes, "root").drop("root", "copies")
    return texts.select("doc_id", "text_key").join(named, "text_key").select(
        "doc_id", "class_id", "n_links", "class_size", "text_id", "linked_id", "text_key")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, n_links, class_size, text_id, text_key`` of every row, as in ``grouped_documents``."""
    return grouped_documents(docs, id_col, text_col, similarity).drop("linked_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, text_key`` of the documents that stand for their groups: the smallest id of each class.

    Classes are those of ``near_duplicates``; links inside them are not counted,
    so a very large class costs no more than its size.
    """
    texts = keyed(docs, id_col, text_col)
    by_text = texts.groupBy("text_key").agg(F.min("doc_id").alias("text_id"))
    roots = connected(connecting_pairs(texts, similarity))
    # Nulls sort last: a null id stands for a class only when no other can.
    first = F.min(F.struct(F.col("text_id").isNull().alias("no_id"), "text_id", "text_key")).alias("first")
    return (by_text.join(roots, "text_key", "left").groupBy(F.coalesce("root", "text_key").alias("root")).agg(first)
            .select(F.col("first.text_id").alias("doc_id"), F.col("first.text_key").alias("text_key")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document, its number of links, and a document that it is similar to."""
    return grouped_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
