"""Mining of phrases whose words belong together, level by level over occurrence relations.

A relation holds the places where phrases of one length begin, sorted, with a
code for each phrase.  Two phrases at adjacent places of one piece of text make
a phrase that is one word longer, so merging a relation with itself at
adjacent places gives the next one.  Its phrases are counted, and only the
places of frequent ones are kept and written, since a longer phrase cannot be
frequent where a part is not.

Places never leave the rows they were read in: a row of a relation holds the
places of some documents as packed columns, the merge runs inside it, and only
counts are shuffled, summed before they are.  Frequent codes travel to the
tasks as a bit filter of bounded size.  It may let rare phrases pass, never drop
a frequent one, and the last step counts the phrases that are left by their
words, so all figures are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.llm.hashing import WHITE, mixed, range_hashes
from reconspark.llm.staging import staged

LONGEST = 4
MIN_COUNT = 30
# A phrase goes when a longer one around it has at least this percentage of its count.
COVERED_PERCENT = 80
REPORTED = 2000
SCORE_SCALE = 2_000_000

# Text that is cut into words at once; documents are not divided, so a longer one is taken alone.
CHUNK_BYTES = 1 << 20
SEGMENT = 1 << 20
# Rows of a relation, each of about a chunk's size, that a task reads or writes at once.
ROWS_AT_ONCE = 8
# Bits in a filter for each frequent code, and in the largest filter (32 MB).
BITS_PER_CODE = 32
MOST_BITS = 1 << 28

# A-Z to lower case, piece ends to line feeds and tabs to spaces.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, places and hashes of the words of folded text; a piece end leaves one place empty."""
    starts, ends, places, hashes, at, place = [], [], [], [], 0, 0
    while at < len(text):
        end = min(at + SEGMENT, len(text))
        while end < len(text) and not WHITE[text[end]]:
            end += 1
        data = np.frombuffer(text, np.uint8, end - at, at)
        edge = np.diff(np.concatenate([[True], WHITE[data], [True]]).astype(np.int8))
        first, after = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        breaks = np.cumsum(data == 10)
        hashes.append(range_hashes(data, first, after))
        places.append(place + np.arange(len(first)) + breaks[first])
        starts.append(first + at)
        ends.append(after + at)
        place += len(first) + int(breaks[-1])
        at = end
    joined = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (starts, ends, places)]
    return *joined, np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def merged(places: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The relation of phrases one word longer: those that begin at adjacent places, merged."""
    adjacent = np.flatnonzero(places[1:] == places[:-1] + 1)
    return places[adjacent], mixed(codes[adjacent] * np.uint64(0x9E3779B97F4A7C15) + codes[adjacent + 1])


def kept(places: np.ndarray, codes: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of a relation whose codes are in a filter."""
    cell = codes & np.uint64(8 * len(bits) - 1)
    found = (bits[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return places[found], codes[found]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Folded texts of one language joined line by line, some megabytes at a time."""
    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        held: dict[str, int] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            waiting.setdefault(lang, []).append((text.as_py() or "").encode().translate(FOLDED))
            held[lang] = held.get(lang, 0) + len(waiting[lang][-1])
            if held[lang] >= CHUNK_BYTES:
                yield lang, b"\n".join(waiting.pop(lang))
                del held[lang]
        yield from ((lang, b"\n".join(texts)) for lang, texts in waiting.items())


def _lang_code(lang: str) -> np.uint64:
    return range_hashes(np.frombuffer(lang.encode() + b"\n", np.uint8), np.array([0]), np.array([len(lang.encode()) + 1]))[0]


# Places are stored as steps from one to the next; only a step of 1, to an adjacent place, has to be exact.
RELATION = "lang string, n long, steps binary, codes binary"


def _row(lang: str, n: int, places: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
    steps = np.minimum(np.diff(places, prepend=-1), 255).astype(np.uint8)
    return pa.RecordBatch.from_pydict({"lang": [lang], "n": [n], "steps": [steps.tobytes()], "codes": [codes.tobytes()]})


def word_relation(docs: DataFrame) -> DataFrame:
    """The relation of single words over ``docs`` (``lang, text``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _chunks(batches):
            _, _, places, hashes = words_of(text)
            yield _row(lang, len(places), places, hashes ^ _lang_code(lang))

    return docs.mapInArrow(read, RELATION)


def _relation_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    for batch in batches:
        for lang, steps, codes in zip(batch["lang"], batch["steps"], batch["codes"], strict=True):
            places = np.cumsum(np.frombuffer(steps.as_py(), np.uint8), dtype=np.int64)
            yield lang.as_py(), places, np.frombuffer(codes.as_py(), np.uint64)


def _next(places, codes, bits):
    """The merge of a relation with itself, after places that ``bits`` rules out are gone."""
    return merged(*(kept(places, codes, bits) if bits is not None else (places, codes)))


def frequent_codes(relation: DataFrame, min_count: int, longer: bool, bits: np.ndarray | None = None) -> DataFrame:
    """Codes found at least ``min_count`` times in a relation, or in its merge with itself."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, places, codes in _relation_rows(batches):
            found, n = np.unique(_next(places, codes, bits)[1] if longer else codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["code", "n"])

    return relation.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count)


def code_filter(codes: DataFrame) -> np.ndarray:
    """A bit filter with the codes of a table; its size is bounded whatever theirs."""
    codes = staged(codes.select("code"), "frequent-codes")
    size = 1 << 16
    while size < min(MOST_BITS, BITS_PER_CODE * codes.count()):
        size *= 2
    cell = F.col("code").bitwiseAND(F.lit(size - 1))
    filled = (codes.groupBy(F.shiftright(cell, 6).alias("at"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(code & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(size // 64, "<i8")
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return bits.view(np.uint8)


def longer_relation(relation: DataFrame, shorter: np.ndarray | None, bits: np.ndarray) -> DataFrame:
    """A relation merged with itself, with the places that are in the filter ``bits``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, places, codes in _relation_rows(batches):
            yield _row(lang, 0, *kept(*_next(places, codes, shorter), bits))

    return relation.mapInArrow(merge, RELATION)


def phrase_counts(docs: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """``lang, phrase, a``: occurrences of the phrases that the filters of all lengths let pass, counted by their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _chunks(batches):
            starts, ends, all_places, codes = words_of(text)
            places, codes = kept(all_places, codes ^ _lang_code(lang), filters[0])
            for length, bits in enumerate(filters, 1):
                if length > 1:
                    places, codes = kept(*merged(places, codes), bits)
                _, one, n = np.unique(codes, return_index=True, return_counts=True)
                at = np.searchsorted(all_places, places[one])
                phrases = [b" ".join(text[a:b].split()).decode()
                           for a, b in zip(starts[at].tolist(), ends[at + length - 1].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(phrases, pa.string()),
                                                  pa.array(n)], names=["lang", "phrase", "a"])

    return docs.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(
        F.sum("a").alias("a"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words found ``min_count`` times, and the words of each language."""
    relation = staged(word_relation(docs), "word-places", rows_at_once=ROWS_AT_ONCE)
    totals = relation.groupBy("lang").agg(F.sum("n").alias("n"))
    filters, last = [code_filter(frequent_codes(relation, min_count, longer=False))], None
    for length in range(2, longest + 1):
        last = filters[-1] if length == 2 else None  # longer relations were written without rare phrases
        filters.append(code_filter(frequent_codes(relation, min_count, longer=True, bits=last)))
        if length < longest:
            relation = staged(longer_relation(relation, last, filters[-1]), f"places-of-{length}-words",
                              rows_at_once=ROWS_AT_ONCE)
    return phrase_counts(docs, filters).where(F.col("a") >= min_count), totals


def _words(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def score_phrases(frequent: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """``lang, phrase, a, l, r, score`` for phrases of two words or more that no longer phrase covers.

    The score weighs a phrase against its parts at its weakest cut.  Sums and
    products are decimals, as they may pass 64 bits.
    """
    counted = staged(frequent, "frequent-phrases")
    phrases = counted.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    cuts = phrases.where("size > 1").select(
        "lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    part = {side: counted.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("a").alias(side)) for side in "lr"}
    scored = (
        cuts.withColumns({"l_part": _words(1, F.col("cut")), "r_part": _words(F.col("cut") + 1, F.col("size") - F.col("cut"))})
        .join(part["l"], ["lang", "l_part"]).join(part["r"], ["lang", "r_part"])
        .withColumns({"wide_a": wide["a"], "wide_parts": wide["l"] + wide["r"]})
        .withColumn("score", F.expr(f"cast({SCORE_SCALE} as decimal(10,0)) * wide_a div wide_parts"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )
    inner = phrases.where("size > 2").select(
        "lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    ).select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("first")
             ).select("lang", _words(F.col("first"), F.col("length")).alias("phrase"), F.col("a").alias("around"))
    covering = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    uncovered = F.col("around").isNull() | (
        F.col("around").cast("decimal(19,0)") * 100 < F.col("a").cast("decimal(19,0)") * covered_percent)
    return scored.join(covering, ["lang", "phrase"], "left").where(uncovered).select(
        "lang", "phrase", "a", "best.l", "best.r", "best.score")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = REPORTED,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut and
    ``n`` all words.  Letters A-Z are lower-cased; punctuation and line ends
    divide a text into pieces that no phrase crosses.  A null language counts
    as ``und``, a null or empty text has no words, repeated rows count each
    time, and other columns are ignored.  An empty table, or one without
    frequent phrases, gives an empty result.
    """
    from pyspark.sql import Window

    docs = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    frequent, totals = frequent_phrases(docs, min_count, longest)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score_phrases(frequent).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
