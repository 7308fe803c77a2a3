"""Mixing documents so that the expected tokens per domain match target weights.

Domains are learned from labelled documents: a naive Bayes classifier over
hashed words gives every document a soft membership in each domain.  Every
document then gets a rate, the number of times it should be used.  The rates
minimise the squared distance between expected domain totals and targets
under the constraint that none is negative, by projected gradient steps.
Each step needs one sum per domain from the whole corpus and nothing else.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.llm.staging import small_table, staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKETS = 1 << 14
# The classifier is fitted on about this many labelled documents at most.
LABELLED_DOCUMENTS = 10_000
STEPS = 15

# Share of all tokens that each domain should have; the first one is never used more than it is there.
TARGETS = {"clean": 0.95, "rough": 0.05, "toxic": 0.0}


def words(text: Column) -> Column:
    """The text's words, among which may be empty strings at both ends."""
    return F.split(text, WHITE_SPACE)


def bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def fit_classifier(labelled: DataFrame, domains: list[str]) -> tuple[list[float], list[list[float]]]:
    """Prior log-odds and per-bucket log-odds of each later domain against the first one.

    ``labelled`` has ``text, domain``.  The counts that come back have a fixed
    size: ``BUCKETS`` times the number of domains.
    """
    counted = (labelled.select("domain", F.explode(words(F.col("text"))).alias("word")).filter("word <> ''")
               .groupBy("domain", bucket(F.col("word")).alias("bucket")).count().collect())
    sizes = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    counts = {d: [1.0] * BUCKETS for d in domains}
    for r in counted:
        if r["domain"] in counts:
            counts[r["domain"]][r["bucket"]] += r["count"]
    logs = {}
    for d in domains:
        total = math.log(sum(counts[d]))
        logs[d] = [math.log(c) - total for c in counts[d]]
    prior = [math.log((sizes.get(d, 0) + 1) / (sizes.get(domains[0], 0) + 1)) for d in domains[1:]]
    return prior, [[round(a - b, 4) for a, b in zip(logs[d], logs[domains[0]], strict=True)] for d in domains[1:]]


def memberships(docs: DataFrame, prior: list[float], odds: list[list[float]]) -> DataFrame:
    """``doc_id, text_key, tokens, posterior`` for each row of ``doc_id, text_key, text``.

    ``posterior`` holds the domains' probabilities.  Words are not independent,
    so their summed odds count by the square root of their number.  The table
    of odds has ``BUCKETS`` rows, whatever the corpus.
    """
    names = [f"odds_{i}" for i in range(len(odds))]
    table = small_table(docs.sparkSession, **dict(zip(names, odds, strict=True))).withColumnRenamed("id", "bucket")
    # Sums are taken in the task that reads a document, so single words are never shuffled.
    summed = (
        docs.withColumn("row", F.monotonically_increasing_id())
        .select("doc_id", "text_key", "row", F.explode(words(F.col("text"))).alias("word"))
        .select("doc_id", "text_key", "row", F.when(F.col("word") != "", bucket(F.col("word"))).alias("bucket"))
        .join(F.broadcast(table), "bucket", "left")
        .groupBy("doc_id", "text_key", "row")
        .agg(F.count("bucket").alias("tokens"), *(F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n in names))
    )
    scale = F.sqrt(F.greatest(F.col("tokens"), F.lit(1)).cast("double")) / 4
    weights = [F.lit(1.0), *(F.exp(F.least(F.lit(300.0), F.lit(p) + F.col(n) / scale))
                             for p, n in zip(prior, names, strict=True))]
    total = sum(weights[1:], weights[0])
    return summed.select("doc_id", "text_key", "tokens", F.array(*(w / total for w in weights)).alias("posterior"))


def fit_rates(weighted: DataFrame, weights: list[float], steps: int = STEPS) -> Column:
    """The rate of a document, as an expression over its ``posterior``.

    ``weighted`` has ``tokens, posterior``.  Rates start at one.  A step moves
    each rate along its gradient and cuts it off at zero.  Gradients are scaled
    by document length and domain total, which treats long and short documents
    alike and is the longest step that cannot overshoot.  The budget is what the first domain fills without repetition.
    """
    n = len(weights)

    def totals(rate: Column) -> list[float]:
        row = weighted.agg(*(F.coalesce(F.sum(rate * F.col("tokens") * F.col("posterior")[k]), F.lit(0.0))
                             for k in range(n))).first()
        return list(row)

    have = totals(F.lit(1.0))
    budget = have[0] / weights[0]
    targets, sizes = [w * budget for w in weights], [max(h, 1.0) for h in have]
    moves: list[list[float]] = []

    def rate() -> Column:
        found = F.lit(1.0)
        if moves:
            table = F.array(*(F.array(*map(F.lit, m)) for m in moves))
            found = F.aggregate(table, found, lambda r, m: F.greatest(F.lit(0.0), r + sum(
                (m[k] * F.col("posterior")[k] for k in range(1, n)), m[0] * F.col("posterior")[0])))
        return found

    for _ in range(steps):
        gap = [t - h for t, h in zip(targets, have, strict=True)]
        moves.append([g / size for g, size in zip(gap, sizes, strict=True)])
        before, have = have, totals(rate())
        if max(abs(h - b) for h, b in zip(have, before, strict=True)) < 1e-3 * sum(sizes):
            break
    return rate()


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
        text_col: str = "text") -> DataFrame:
    """``doc_id, tokens, posterior, rate, copies`` of every row of ``docs``.

    ``labelled`` has ``text, domain`` with the names in ``targets``, whose
    first weight must be positive.  ``copies`` is the rate rounded up or down
    by a hash of the row, right on average.  A null or empty text has no
    tokens and the labels' prior as membership; repeated rows are rated alike.
    """
    domains = list(targets)
    total = sum(targets.values())
    prior, odds = fit_classifier(labelled, domains)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    weighted = staged(memberships(texts, prior, odds), "memberships")
    rate = fit_rates(weighted, [targets[d] / total for d in domains])
    chance = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(1 << 20)) / float(1 << 20)
    return (weighted.withColumn("rate", rate)
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int")))


def labelled_documents(docs: DataFrame, labels: DataFrame, at_most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """``text, domain`` of about ``at_most`` documents with quality and toxicity labels."""
    known = labels.filter("doc_id is not null and quality is not null and toxic is not null")
    share = at_most / max(known.count(), at_most)
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough").otherwise("clean")
    # Chosen by a hash of the id, so the table to broadcast has a known size.
    chosen = (known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
              .select("doc_id", domain.alias("domain")).dropDuplicates(["doc_id"]))
    return staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain"),
                  "labelled-texts")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain memberships and rate of every document under the default targets."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    mixed = mix(docs, labelled_documents(docs, labels), TARGETS)
    return mixed.select("doc_id", "tokens", *(F.col("posterior")[i].alias(d) for i, d in enumerate(TARGETS)),
                        "rate", "copies")
