"""Scoring of documents with a log-bilinear neural language model.

The corpus is coded once, block by block: a block is a few million words, its
own vocabulary, and its documents as positions in that vocabulary.  Counts of
words over all training documents then need one row per word and block, not
per occurrence.

The model predicts a word's class from the classes of the two words before it,
and the word from its class.  Classes come from a word's ending.  The class
model is log-bilinear: the two context vectors, each through its own matrix,
add up to a prediction that is compared with every class vector.  It is
trained by noise-contrastive estimation in the tasks that hold the blocks; the
parameters of all blocks are averaged after each round.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.llm.staging import staged

CLASSES = 128  # a power of two; class 0 is the end of a text
WIDTH = 16
BLOCK_TOKENS = 4_000_000
ROUNDS = 2
NOISE = 8

# Parameters: class vectors, their biases, and one matrix for each of the two context places.
SHAPES = ((CLASSES, WIDTH), (CLASSES, 1), (WIDTH, WIDTH), (WIDTH, WIDTH))


def word_code(word: bytes, endings: dict[bytes, int]) -> int:
    """A 64-bit code of a word whose last bits are its class, decided by the last three bytes."""
    end = word[-3:]
    kind = endings.get(end)
    if kind is None:
        kind = endings[end] = 1 + zlib.crc32(end) % (CLASSES - 1)
    return xxhash.xxh3_64_intdigest(word) & -CLASSES | kind


def _code_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()),
                       ("tokens", pa.binary()), ("words", pa.binary()), ("counts", pa.binary()),
                       ("contexts", pa.binary())])
    endings: dict[bytes, int] = {}
    block = TaskContext.get().partitionId() << 24

    def start():
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        known[b""]  # the end of a text has place 0
        return known, [], 0

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), kinds, strict=True)],
                                          schema=kinds)

    def vocabulary(known: dict[bytes, int], learned: list[np.ndarray]) -> pa.RecordBatch:
        codes = np.fromiter((word_code(w, endings) if w else 0 for w in known), np.uint64, len(known))
        tokens = np.concatenate(learned) if learned else np.zeros(0, np.int32)
        counts = np.bincount(tokens, minlength=len(known)).astype(np.int64)
        seen = context_counts((codes & np.uint64(CLASSES - 1)).astype(np.int64)[tokens])
        return rows([(block, None, None, None, codes.tobytes(), counts.tobytes(), seen.tobytes())])

    known, learned, n = start()
    for batch in batches:
        found = []
        for doc_id, held_out, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            words = text.as_py().encode().lower().split()
            tokens = np.fromiter(map(known.__getitem__, [*words, b""]), np.int32, len(words) + 1)
            found.append((block, doc_id.as_py(), held_out.as_py(), tokens.tobytes(), None, None, None))
            if not held_out.as_py():
                learned.append(tokens)
            n += len(tokens)
            if n >= BLOCK_TOKENS:
                yield from (rows(found), vocabulary(known, learned))
                known, learned, n = start()
                found, block = [], block + 1
        if found:
            yield rows(found)
    if n:
        yield vocabulary(known, learned)


def contexts(classes: np.ndarray) -> np.ndarray:
    """Classes of the two tokens before each token, as one number; every text begins after two ends."""
    before = np.concatenate([[0], classes[:-1]])
    second = np.concatenate([[0, 0], classes[:-2]])[:len(classes)]
    return np.where(before == 0, 0, second) * CLASSES + before


def context_counts(classes: np.ndarray) -> np.ndarray:
    """Rows of context, class and count for all tokens of a block."""
    if not len(classes):
        return np.zeros((0, 3), np.int32)
    found = np.bincount(contexts(classes) * CLASSES + classes, minlength=CLASSES ** 3)
    at = np.flatnonzero(found)
    return np.stack([at // CLASSES, at % CLASSES, found[at]], 1).astype(np.int32)


def unpacked(flat: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum([a * b for a, b in SHAPES])
    return [flat[e - a * b:e].reshape(a, b) for e, (a, b) in zip(ends, SHAPES, strict=True)]


def first_parameters(shares: np.ndarray) -> np.ndarray:
    """Small random vectors, and biases that start at the classes' log frequencies."""
    r = np.random.default_rng(1)
    flat = r.normal(0, 0.1, sum(a * b for a, b in SHAPES))
    unpacked(flat)[1][:, 0] = np.log(shares)
    return flat


def log_probabilities(flat: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural log-probability of every class after each context; each row sums to one."""
    vectors, bias, near, far = unpacked(flat)
    guess = vectors[context % CLASSES] @ near + vectors[context // CLASSES] @ far
    scores = guess @ vectors.T + bias[:, 0]
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def train(flat: np.ndarray, seen: np.ndarray, shares: np.ndarray, seed: int, steps: int = 150,
          batch: int = 4096, rate: float = 0.1) -> np.ndarray:
    """Noise-contrastive estimation on tokens drawn in proportion to their counts, with Adagrad steps."""
    if not len(seen):
        return flat
    r = np.random.default_rng(seed)
    flat, squares = flat.copy(), np.full(len(flat), 1e-6)
    edges, noise_edges, log_noise = np.cumsum(seen[:, 2]), np.cumsum(shares), np.log(NOISE * shares)
    one_of = np.eye(CLASSES)
    for _ in range(steps):
        drawn = seen[np.searchsorted(edges, r.integers(0, edges[-1], batch), "right")]
        near_at, far_at = drawn[:, 0] % CLASSES, drawn[:, 0] // CLASSES
        noise = np.searchsorted(noise_edges, r.random((batch, NOISE)) * noise_edges[-1], "right")
        classes = np.concatenate([drawn[:, 1:2], np.minimum(noise, CLASSES - 1)], 1)
        vectors, bias, near, far = unpacked(flat)
        guess = vectors[near_at] @ near + vectors[far_at] @ far
        chosen = vectors[classes]
        scores = np.einsum("bw,bkw->bk", guess, chosen) + bias[classes, 0]
        error = 1 / (1 + np.exp(np.clip(log_noise[classes] - scores, -30, 30)))  # belief that it is data
        error[:, 0] -= 1
        change = np.zeros_like(flat)
        d_vectors, d_bias, d_near, d_far = unpacked(change)
        d_guess = np.einsum("bk,bkw->bw", error, chosen)
        hit = np.bincount((np.arange(batch)[:, None] * CLASSES + classes).ravel(), error.ravel(),
                          batch * CLASSES).reshape(batch, CLASSES)
        d_vectors += hit.T @ guess
        d_bias[:, 0] += hit.sum(0)
        for at, matrix, d_matrix in ((near_at, near, d_near), (far_at, far, d_far)):
            d_matrix += vectors[at].T @ d_guess
            d_vectors += one_of[at].T @ (d_guess @ matrix.T)
        change /= batch
        squares += change ** 2
        flat -= rate * change / np.sqrt(squares)
    return flat


def fit_classes(coded: DataFrame, shares: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Parameters trained on every block's tokens, averaged over blocks by their number of tokens."""
    flat = first_parameters(shares)
    for step in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch], start=flat, step=step) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    seen = np.frombuffer(packed.as_buffer(), np.int32).reshape(-1, 3)
                    if len(seen):
                        found = train(start, seen, shares, seed=block * 31 + step)
                        weight = float(seen[:, 2].sum())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.arange(len(found), dtype=np.int32)), pa.array(found * weight),
                             pa.array(np.full(len(found), weight))], names=["at", "value", "weight"])

        means = (coded.filter("contexts is not null").select("block", "contexts")
                 .mapInArrow(learn, "at int, value double, weight double")
                 .groupBy("at").agg((F.sum("value") / F.sum("weight")).alias("value")).collect())
        for row in means:  # as many rows as parameters
            flat[row["at"]] = row["value"]
    return flat


def _block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, words, counts in zip(*(batch.column(i) for i in range(3)), strict=True):
            codes, n = np.frombuffer(words.as_buffer(), np.int64), np.frombuffer(counts.as_buffer(), np.int64)
            for at in range(0, len(codes), 50_000):
                part = codes[at:at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), block.as_py())), pa.array(np.arange(at, at + len(part), dtype=np.int32)),
                     pa.array(part), pa.array(n[at:at + 50_000])], names=["block", "at", "word", "n"])


SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    Rows where ``held_out`` is true are scored and not learned from; null means
    false.  A text's tokens are its words with A-Z lower-cased, then one end, so
    a null or empty text is one token.  ``base_score`` adds up smoothed word
    frequencies, ``score`` the model's log10 probabilities.  Repeated rows are
    learned from and scored each.  Other columns are ignored.
    """
    coded = staged(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .mapInArrow(_code_blocks, "block long, doc_id long, held_out boolean, tokens binary, words binary, "
                                  "counts binary, contexts binary"), "coded-corpus")
    rows = coded.filter("words is not null").select("block", "words", "counts").mapInArrow(
        _block_words, "block long, at int, word long, n long")
    # A word has one row per block at most, so no word's group outgrows the number of blocks.
    words = staged(rows.join(rows.groupBy("word").agg(F.sum("n").alias("total")), "word"), "word-counts")
    kinds = (words.filter("total > 0").groupBy("word").agg(F.first("total").alias("total"))
             .groupBy((F.col("word").bitwiseAND(F.lit(CLASSES - 1))).alias("kind"))
             .agg(F.sum("total").alias("tokens"), F.count(F.lit(1)).alias("words")).collect())
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in kinds:
        tokens[row["kind"]], distinct[row["kind"]] = row["tokens"], row["words"]
    n_train, n_words = int(tokens.sum()), int(distinct.sum())
    model = fit_classes(coded, (tokens + 1) / (tokens + 1).sum())

    def score(texts: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        total, code = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
        total[counts["at"]], code[counts["at"]] = counts["total"], counts["word"]
        kind = code & CLASSES - 1
        base = np.log10((total + 1) / (n_train + n_words + 1))
        within = np.log10((total + 1) / (tokens + distinct + 1)[kind])
        # All contexts of two classes at once; a block holds many times more tokens than there are contexts.
        table = np.concatenate([log_probabilities(model, np.arange(i, i + 4096)) for i in range(0, CLASSES ** 2, 4096)])
        found = []
        for doc_id, held, packed in zip(texts["doc_id"], texts["held_out"], texts["tokens"], strict=True):
            at = np.frombuffer(packed, np.int32)
            found.append((doc_id, held, len(at), int((total[at] > 0).sum()), n_train, base[at].sum(),
                          table[contexts(kind[at]), kind[at]].sum() / np.log(10) + within[at].sum()))
        return pd.DataFrame(found, columns=[c.split()[0] for c in SCORES.split(", ")]).astype({"doc_id": "Int64"})

    texts = coded.filter("tokens is not null").select("block", "doc_id", "held_out", "tokens")
    return texts.groupBy("block").cogroup(words.select("block", "at", "word", "total").groupBy("block")).applyInPandas(
        score, SCORES)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of the id, is held out of the training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
