"""What every run of a series would have found, from one pass over each side.

Runs differ in two ways: a later run judges more days, and sees source rows that
reached the database since.  Both only ever add rows, so each row counts from
one run on.  A key therefore keeps its counts over long stretches of runs, and
is described by the few stretches in which they are the same, whatever the
number of runs.  The same holds for the span and the reported days of a business.

Days are judged in order: a run may not settle fewer days than the one before.
Runs for which that fails, or whose history or gap report starts elsewhere, form
a series of their own and take a pass of their own (:func:`in_series`).
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reconspark.operators import reconcile as rc
from reconspark.operators.conform import KEY, kept
from reconspark.plans.validation import Run

FINDINGS = ("missing_in_published", "missing_in_source", "mismatch_rows_source", "mismatch_rows_published",
            "gaps_total", "gaps_since")


def in_series(runs: list[Run]) -> list[tuple[int, list[Run]]]:
    """Runs by date, cut where a pass of their own begins, each part with the number of its first run."""
    parts: list[tuple[int, list[Run]]] = []
    for at, run in enumerate(sorted(runs, key=lambda r: r.run_date)):
        last = parts[-1][1][-1] if parts else None
        if last and (last.history_start, last.gap_since) == (run.history_start, run.gap_since) and (
                last.settled_end <= run.settled_end):
            parts[-1][1].append(run)
        else:
            parts.append((at, [run]))
    return parts


def _looked_up(day: str, first: dt.date, numbers: list[int]) -> Column:
    """The number that belongs to a day: one constant list, from ``first`` on; null outside."""
    constant = F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<int>")
    return F.get(constant, F.datediff(day, F.lit(first)))


def _judged_from(runs: list[Run], day: str) -> Column:
    """Number of the first run that judges ``day``; null if none does."""
    first, ends = runs[0].history_start, [r.settled_end for r in runs]
    days = range(max(0, (ends[-1] - first).days + 1))
    return _looked_up(day, first, [bisect_left(ends, first + dt.timedelta(days=d)) for d in days] or [-1])


def _seen_from(runs: list[Run], loaded_at: str) -> Column:
    """Number of the first run whose date is after the day a row was loaded; null if none is."""
    dates = [r.run_date for r in runs]
    days = range((dates[-1] - dates[0]).days)
    return F.when(F.to_date(loaded_at) < F.lit(dates[0]), 0).otherwise(
        _looked_up(loaded_at, dates[0], [bisect_right(dates, dates[0] + dt.timedelta(days=d)) for d in days] or [-1]))


def _counting_rows(source: DataFrame, published: DataFrame, runs: list[Run]) -> DataFrame:
    """Kept rows of both sides with the run they count from."""
    judged = _judged_from(runs, "cut_date")
    seen = _seen_from(runs, "loaded_at")
    src = kept(source).select(*KEY, F.lit(True).alias("is_source"), F.when(
        judged.isNotNull() & seen.isNotNull(), F.greatest(judged, seen)).alias("since_run"))
    pub = kept(published).select(*KEY, F.lit(False).alias("is_source"), judged.alias("since_run"))
    return src.unionByName(pub).where(F.col("since_run") >= 0)


def key_stretches(source: DataFrame, published: DataFrame, runs: list[Run]) -> DataFrame:
    """Per key, the stretches of runs ``from_run .. to_run`` in which its counts and status are the same."""
    ordered = Window.partitionBy(*KEY).orderBy("since_run")
    counts = _counting_rows(source, published, runs).groupBy(*KEY, "since_run").agg(
        F.count_if("is_source").alias("s"), F.count_if(~F.col("is_source")).alias("p"))
    return rc.with_status(counts.select(
        *KEY, F.col("since_run").alias("from_run"),
        (F.lead("since_run", 1, len(runs)).over(ordered) - 1).alias("to_run"),
        F.sum("s").over(ordered).alias("n_source"), F.sum("p").over(ordered).alias("n_published")))


def _changes_of_keys(stretches: DataFrame) -> DataFrame:
    """By how much each finding grows at each run, from the stretches of all keys."""
    status, sign = F.col("status"), F.col("sign")
    starts_and_ends = stretches.where(status != rc.MATCH).select(
        "status", "n_source", "n_published",
        F.inline(F.array(F.struct(F.col("from_run").alias("run"), F.lit(1).alias("sign")),
                         F.struct((F.col("to_run") + 1).alias("run"), F.lit(-1).alias("sign")))))

    def rows(of_status, count):
        return F.sum(F.when(status == of_status, sign * F.col(count)).otherwise(0))

    return starts_and_ends.groupBy("run").agg(
        rows(rc.MISSING_IN_PUBLISHED, "n_source").alias("missing_in_published"),
        rows(rc.MISSING_IN_SOURCE, "n_published").alias("missing_in_source"),
        rows(rc.COUNT_MISMATCH, "n_source").alias("mismatch_rows_source"),
        rows(rc.COUNT_MISMATCH, "n_published").alias("mismatch_rows_published"))


def _changes_of_gaps(source: DataFrame, runs: list[Run]) -> DataFrame:
    """By how much the missing days grow at each run.

    A day that a business reports widens its span, fills a hole, or both.
    """
    since = F.lit(runs[0].gap_since)
    days = _counting_rows(source, source.limit(0), runs).groupBy("business_id", "cut_date").agg(
        F.min("since_run").alias("run"))
    order = Window.partitionBy("business_id").orderBy("run", "cut_date")
    until_now = order.rowsBetween(Window.unboundedPreceding, 0)
    before = order.rowsBetween(Window.unboundedPreceding, -1)

    def span(window, start=None):
        first, last = F.min("cut_date").over(window), F.max("cut_date").over(window)
        first = first if start is None else F.greatest(first, start)
        return F.when(last.isNull(), 0).otherwise(F.greatest(F.datediff(last, first) + 1, F.lit(0)))

    return days.select(
        "run", (span(until_now) - span(before) - 1).alias("total"),
        (span(until_now, since) - span(before, since) - (F.col("cut_date") >= since).cast("int")).alias("since"),
    ).groupBy("run").agg(F.sum("total").alias("gaps_total"), F.sum("since").alias("gaps_since"))


def finding_trend(source: DataFrame, published: DataFrame, runs: list[Run]) -> DataFrame:
    """``run_date, finding, n_rows, change``: every finding's rows in every run, and its change since the run before.

    ``source`` holds ``loaded_at`` beside the key; a run sees what was loaded
    before its date.  All published rows are seen by every run.
    """
    spark = source.sparkSession
    if not runs:
        return spark.createDataFrame([], "run_date date, finding string, n_rows bigint, change bigint")

    def counted(part: list[Run]) -> DataFrame:
        changes = _changes_of_keys(key_stretches(source, published, part)).unionByName(
            _changes_of_gaps(source, part), allowMissingColumns=True)
        every = spark.createDataFrame([(i, r.run_date) for i, r in enumerate(part)], "run int, run_date date")
        # One row per run and finding from here on: single windows over a bounded table.
        so_far = Window.partitionBy("finding").orderBy("run")
        return (every.join(changes.groupBy("run").agg(*(F.sum(f).alias(f) for f in FINDINGS)), "run", "left")
                .unpivot(["run", "run_date"], list(FINDINGS), "finding", "grown")
                .select("run_date", "finding", F.sum(F.coalesce("grown", F.lit(0))).over(so_far).cast("bigint").alias("n_rows")))

    by_run = Window.partitionBy("finding").orderBy("run_date")
    return reduce(DataFrame.unionByName, (counted(part) for _, part in in_series(runs))).withColumn(
        "change", F.col("n_rows") - F.lag("n_rows").over(by_run))


def open_disagreements(source: DataFrame, published: DataFrame, runs: list[Run]) -> DataFrame:
    """Keys that disagree in the latest run, and since which run they have without a break.

    Columns ``cut_date, business_id, status, difference, open_since, n_runs``.
    A change from one kind of disagreement to another is no break.
    """
    spark = source.sparkSession
    if not runs:
        return spark.createDataFrame([], "cut_date date, business_id bigint, status string, difference bigint, "
                                         "open_since date, n_runs int")

    def flagged(at: int, part: list[Run]) -> DataFrame:
        return key_stretches(source, published, part).where(F.col("status") != rc.MATCH).select(
            *KEY, "status", "difference", (F.col("from_run") + at).alias("from_run"), (F.col("to_run") + at).alias("to_run"))

    newest = Window.partitionBy(*KEY).orderBy(F.desc("from_run"))
    unbroken = F.col("to_run") + 1 == F.lag("from_run", 1, len(runs)).over(newest)
    dates = [r.run_date for r in sorted(runs, key=lambda r: r.run_date)]
    names = F.split(F.lit(",".join(map(str, dates))), ",").cast("array<date>")
    return (
        reduce(DataFrame.unionByName, (flagged(at, part) for at, part in in_series(runs)))
        .withColumn("unbroken", unbroken)
        .withColumn("unbroken", F.min("unbroken").over(newest)).where("unbroken")
        .groupBy(*KEY).agg(F.max_by(F.struct("status", "difference"), "from_run").alias("last"),
                           F.min("from_run").alias("since"))
        .select(*KEY, "last.status", "last.difference", F.get(names, F.col("since")).alias("open_since"),
                (F.lit(len(runs)) - F.col("since")).cast("int").alias("n_runs"))
    )
