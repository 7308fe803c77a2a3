"""Quality rules for web text, run as a short-circuit cascade.

All measures and rules are column expressions.  A rule that is cheap and
rejects much should run first: the cascade times each rule and counts its
rejections on a small sample, sorts the rules by rejections per second, and
evaluates the next rule only for documents that passed the ones before.  The
order changes the time only, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Rows on which costs and selectivities are estimated, about.
SAMPLE_ROWS = 1000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Number of words inside ``width``-word windows that occur twice or more among ``words``."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
            twice = F.filter(rows, lambda r, j: same(r, F.get(rows, j - 1)) | same(r, F.get(rows, j + 1)))
            return F.sort_array(F.transform(twice, lambda r: r["i"]))

        # Each repeated window adds its words up to the start of the next one.
        steps = bind(bind(placed, starts), lambda at: F.transform(
            at, lambda x, j: F.least(F.lit(width), F.coalesce(F.get(at, j + 1) - x, F.lit(width)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = bind(hashed, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (width - 1)), lambda i: F.xxhash64(F.slice(h, i, width))))
    return F.when(F.size(words) <= width, 0).otherwise(
        bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_measures(text: Column) -> Column:
    """A struct of the ``MEASURES`` of a text; a null text measures as empty."""
    text = F.coalesce(text, F.lit(""))
    words = bind(F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)), lambda w: F.struct(
        F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"), repeated_words(w).alias("repeated")))
    lines = bind(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD)), lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    return bind(F.struct(words.alias("w"), lines.alias("l")), lambda m: F.struct(
        m["w"]["n"].cast("long").alias("n_words"),
        m["w"]["chars"].cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        m["l"]["n"].cast("long").alias("n_lines"),
        m["l"]["repeated"].cast("long").alias("n_dup_lines"),
        m["w"]["repeated"].cast("long").alias("n_repeat_words"),
    ))


def quality_rules() -> dict[str, Column]:
    """Conditions under which a document is rejected, over ``text`` and its measures."""
    letters = lambda kind: F.char_length(F.regexp_replace("text", rf"[^\p{{{kind}}}]+", ""))
    return {
        "symbols": F.col("n_symbols") > 0.1 * F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") > 0.5 * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
        "shouting": letters("Lu") > 0.4 * letters("L"),
        "exclamations": F.char_length(F.regexp_replace("text", r"[^!?]+", "")) > 0.3 * F.col("n_words"),
        "letters": letters("L") < 0.5 * F.col("word_chars"),
    }


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of ``rules`` by rejections per second on ``sample``, best first.

    Each rule is run once over the sample on its own.  A rule that rejects
    nothing there goes last, cheapest first.
    """
    def measure(name: str) -> tuple[float, float]:
        started = time.perf_counter()
        rejected = sample.agg(F.count_if(F.coalesce(rules[name], F.lit(False)))).first()[0]
        seconds = time.perf_counter() - started
        return -rejected / seconds, seconds

    return sorted(rules, key=measure)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          rules: dict[str, Column] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, text``, the measures, ``base_failed`` and ``kept`` of every document, and its whole row as ``doc``.

    A document fails the base rule when it has under 20 words or more than
    30 % of its words lie in repeated 8-word windows.  The others are kept
    unless one of ``rules`` rejects them; a condition that is null does not.
    Null and empty texts have no words and fail.  Repeated rows are judged
    alike, and other columns have no influence.
    """
    rules = quality_rules() if rules is None else rules
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.struct("*").alias("doc"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))

    def measured(df: DataFrame) -> DataFrame:
        return (df.withColumn("m", text_measures(F.col("text"))).select("doc_id", "text", "doc", "m.*")
                .withColumn("base_failed", base_failed))

    total = texts.count()
    sample = staged(measured(texts.sample(min(1.0, sample_rows / max(total, 1)), seed=7)), "quality-sample")
    ordered = order_rules(sample.filter(~F.col("base_failed")), rules)

    cascade = F.when(F.col("base_failed"), False)
    for name in ordered:
        cascade = cascade.when(rules[name], False)
    return measured(texts).withColumn("kept", cascade.otherwise(True))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
