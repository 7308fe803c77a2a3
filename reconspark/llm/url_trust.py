"""URL filtering by rules, and by trust that spreads over the link graph where no rule applies.

Hosts with allowed pages are trusted seeds, hosts with blocked pages are
distrusted seeds.  Trust flows along links from the trusted seeds, distrust
flows against them from the blocked ones: who links to a bad host is suspect.
Both are personalised PageRanks over host edges.  A page that no rule covers is
blocked when its host collects clearly more distrust than trust, and much of it
for the number of its pages: a few blocked pages say little about a large host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.llm.staging import staged

# Verdict, host suffix and start of the path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

DAMPING = 0.85
STEPS = 12
# A host is blocked when its distrust is over this many times its trust.
DISTRUST_RATIO = 2.0
# and over this many blocked pages for each of its pages.
LEAST_DISTRUST = 0.5
# A page that is not blocked counts as this part of an allowed one.
UNBLOCKED_TRUST = 0.25

HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules=None) -> Column:
    """``rule, verdict`` of the longest rule that fits a host and path; null when none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, suffix, start in sorted(rules or RULES, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == suffix) | F.endswith(host, F.lit("." + suffix))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(suffix + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """``src, dst, weight``: links between hosts, from ``host, html``.

    A relative link stays on its host and adds no edge.  A host and the domain
    it is a subdomain of are linked both ways, as one owner runs both.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(HREF), F.lit(1))).alias("href"))
    outside = (links.filter(F.instr("href", "//") > 0)
               .select(F.col("host").alias("src"),
                       url_parts(F.regexp_replace("href", r"^//", "http://"))[0].alias("dst")))
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\.[^.]+\..+)$", 1)
    owned = pages.select("host").distinct().withColumn("parent", parent).filter("parent <> ''")
    return (
        outside.filter("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
        .union(owned.select("host", "parent", F.lit(1)))
        .union(owned.select("parent", "host", F.lit(1)))
        .groupBy("src", "dst").agg(F.sum("n").cast("double").alias("weight"))
    )


def propagate(edges: DataFrame, seeds: DataFrame, steps: int = STEPS, damping: float = DAMPING) -> DataFrame:
    """``host, trust, distrust`` after ``steps`` steps of both personalised PageRanks.

    ``seeds`` has ``host, trust, distrust``, each column adding up to one.
    Distrust runs over the reversed edges.  What a host without links would
    pass on stays where it is.
    """
    both = edges.select(F.lit(True).alias("good"), "src", "dst", "weight").union(
        edges.select(F.lit(False), "dst", "src", "weight"))
    out = both.groupBy("good", "src").agg(F.sum("weight").alias("total"))
    flows = staged(both.join(out, ["good", "src"]).select("good", "src", "dst", (F.col("weight") / F.col("total")).alias("share")),
                   "host-flows")
    start = staged(seeds.select(F.lit(True).alias("good"), "host", F.col("trust").alias("seed"))
                   .union(seeds.select(F.lit(False), "host", F.col("distrust"))).filter("seed > 0"), "host-seeds")
    ranks = start.select("good", "host", F.col("seed").alias("rank"))
    for step in range(steps):
        passed = (
            ranks.join(flows, (ranks["good"] == flows["good"]) & (ranks["host"] == flows["src"]), "left")
            .select(ranks["good"], F.coalesce("dst", "host").alias("host"),
                    (damping * F.col("rank") * F.coalesce("share", F.lit(1.0))).alias("rank"))
        )
        ranks = (passed.union(start.select("good", "host", ((1 - damping) * F.col("seed")).alias("rank")))
                 .groupBy("good", "host").agg(F.sum("rank").alias("rank")))
        if step % 4 == 3:
            ranks = staged(ranks, "host-ranks")
    return ranks.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("good"), F.col("rank"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(~F.col("good"), F.col("rank"))), F.lit(0.0)).alias("distrust"))


def suspect(allowed: int, blocked: int, ratio: float = DISTRUST_RATIO, least: float = LEAST_DISTRUST) -> Column:
    """Whether a host with ``pages, allowed, blocked, trust, distrust`` is blocked.

    Trust and distrust are shares of all ``allowed`` and all ``blocked`` pages,
    so they are weighed as numbers of pages.  A host's own pages count in full, also
    where links have passed on a part of what they are worth.
    """
    good = F.greatest("allowed", F.coalesce("trust", F.lit(0.0)) * allowed)
    bad = F.greatest("blocked", F.coalesce("distrust", F.lit(0.0)) * blocked)
    unblocked = F.col("pages") - F.col("blocked")
    return (bad > least * F.col("pages")) & (bad > ratio * (good + UNBLOCKED_TRUST * unblocked))


def judge_urls(pages: DataFrame, rules=None, ratio: float = DISTRUST_RATIO) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` of every row with ``page_id, url, html``.

    The longest fitting rule decides; else the host's trust and distrust do,
    and a host that neither reaches is allowed, as are null and relative URLs.
    Repeated rows are judged alike; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = parted.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    by_host = staged(ruled.filter("host <> ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("found.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked")), "host-pages")
    sums = by_host.agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b")).first()
    seeds = by_host.select("host", (F.col("allowed") / F.lit(float(sums["a"] or 1))).alias("trust"),
                           (F.col("blocked") / F.lit(float(sums["b"] or 1))).alias("distrust"))
    ranks = propagate(staged(host_edges(parted), "host-edges"), seeds)
    judged = by_host.join(ranks, "host", "left").withColumn("suspect", suspect(sums["a"] or 0, sums["b"] or 0, ratio))
    return (
        ruled.drop("html").join(judged.select("host", "trust", "distrust", "suspect"), "host", "left")
        .select("page_id", "host", "path", "found.rule",
                F.coalesce("found.verdict", F.when(F.col("suspect"), "block").otherwise("allow")).alias("verdict"),
                F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
