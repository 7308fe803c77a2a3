"""The daily validation run: bound, type, reconcile, find gaps, report.

A run judges the settled history ``history_start .. settled_end`` (the
lag-th business day before the run date).  Rows whose key cannot be formed
are rejected over all input; the rest are kept when their day lies in the
window.

Findings (rows, repeats included):

* ``missing_in_published`` / ``missing_in_source``: kept rows of keys the other side lacks
* ``mismatch_rows_source`` / ``mismatch_rows_published``: each side's rows of keys with unequal counts
* ``gaps_total`` / ``gaps_since``: missing report days inside each business's span, all or from ``gap_since``

Every figure is observed while a table of the run is written, so the sides are
reconciled once and searched for gaps once.  What is observed lies behind the
last shuffle of its write; there a task that is run again counts once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reconspark.operators import reconcile as rc
from reconspark.operators.completeness import days_of_holes, holes_between, report_holes, reported_days
from reconspark.operators.conform import KEY, kept

FINDINGS = (
    "missing_in_published", "missing_in_source", "mismatch_rows_source",
    "mismatch_rows_published", "gaps_since",
)

SUMMARY_ORDER = (
    "rows_source", "rows_published", "rejected_source", "rejected_published",
    "missing_in_published", "missing_in_source", "mismatch_rows_source",
    "mismatch_rows_published", "gaps_total", "gaps_since",
)

SUMMARY_SCHEMA = "run_date date, period_start date, period_end date, finding string, n_rows bigint"


@dataclass(frozen=True)
class Run:
    """One run request: its id, run date, settled window and gap report start."""

    run_id: int
    run_date: dt.date
    history_start: dt.date
    settled_end: dt.date
    gap_since: dt.date


def in_window(history_start, settled_end, column: str = "cut_date") -> F.Column:
    return F.col(column).between(F.lit(history_start), F.lit(settled_end))


def _observed(df: DataFrame, write: Callable[[DataFrame], object], **figures: F.Column) -> dict[str, int]:
    """Write ``df`` through ``write`` and return the figures counted on the way; 0 for a table without rows."""
    seen = Observation()
    write(df.observe(seen, *(F.coalesce(f, F.lit(0)).cast("bigint").alias(name) for name, f in figures.items())))
    found = seen.get
    return {name: int(found.get(name) or 0) for name in figures}


def stage_side(side: DataFrame, name: str, folder: str) -> tuple[DataFrame, dict[str, int]]:
    """Write a typed side once, so that no later step types it again; returns it read back and its rejected rows."""
    path = f"{folder}/staged/{name}"
    counted = _observed(side, lambda df: df.write.mode("overwrite").parquet(path), **{
        f"rejected_{name}": F.count_if(F.col("cut_date").isNull() | F.col("business_id").isNull())})
    return side.sparkSession.read.schema(side.schema).parquet(path), counted


def judge(source: DataFrame, published: DataFrame, run: Run, source_columns, published_columns, folder: str,
          write: Callable[[str, DataFrame], object]) -> dict[str, int]:
    """Find everything a run reports, write its three detail tables and return its figures.

    ``write(name, table)`` receives ``source``, ``published`` and ``gaps``; each
    row names the ``finding`` it belongs to.  The keys that disagree are kept
    in ``folder`` and joined to each side once.
    """
    src = kept(source).where(in_window(run.history_start, run.settled_end))
    pub = kept(published).where(in_window(run.history_start, run.settled_end))
    status, n_source, n_published = F.col("status"), F.col("n_source"), F.col("n_published")

    path = f"{folder}/flagged"
    figures = _observed(
        rc.reconcile_counts(src.select(*KEY), pub.select(*KEY)),
        lambda df: df.where(status != rc.MATCH).select(*KEY, "status").write.mode("overwrite").parquet(path),
        rows_source=F.sum(n_source), rows_published=F.sum(n_published),
        missing_in_published=F.sum(F.when(status == rc.MISSING_IN_PUBLISHED, n_source)),
        missing_in_source=F.sum(F.when(status == rc.MISSING_IN_SOURCE, n_published)),
        mismatch_rows_source=F.sum(F.when(status == rc.COUNT_MISMATCH, n_source)),
        mismatch_rows_published=F.sum(F.when(status == rc.COUNT_MISMATCH, n_published)),
    )
    keys = source.sparkSession.read.schema("cut_date date, business_id bigint, status string").parquet(path)

    write("source", _rows_in_findings(src, "source", keys, source_columns))
    write("published", _rows_in_findings(pub, "published", keys, published_columns))
    return figures | _judge_gaps(report_holes(src.select(*KEY)), run, write)


def _rows_in_findings(side: DataFrame, name: str, keys: DataFrame, columns) -> DataFrame:
    """Rows of one side whose keys disagree, with their status and finding."""
    missing = {"source": rc.MISSING_IN_PUBLISHED, "published": rc.MISSING_IN_SOURCE}[name]
    finding = F.when(F.col("status") == missing, missing).otherwise(f"mismatch_rows_{name}")
    return rc.flagged_rows(side, keys, [missing, rc.COUNT_MISMATCH]).select(*columns, "status", finding.alias("finding"))


def _judge_gaps(holes: DataFrame, run: Run, write: Callable[[str, DataFrame], object]) -> dict[str, int]:
    """Write the missing days of a run's holes and return how many there are."""
    before, after = F.col("cut_date"), F.col("next_date")
    first_reported = F.greatest(F.date_add(before, 1), F.lit(run.gap_since))
    return _observed(
        holes,
        lambda holes: write("gaps", days_of_holes(holes, run.gap_since).withColumn("finding", F.lit("gaps_since"))),
        gaps_total=F.sum(F.datediff(after, before) - 1),
        gaps_since=F.sum(F.greatest(F.datediff(after, first_reported), F.lit(0))),
    )


@dataclass(frozen=True)
class Shared:
    """What runs over the same two sides have in common (:func:`share`)."""

    windows: list[tuple[dt.date, dt.date]]
    totals: list[dict[str, int]]
    source: DataFrame
    published: DataFrame
    holes: DataFrame


def share(source: DataFrame, published: DataFrame, runs: list[Run], source_columns, published_columns,
          folder: str) -> Shared:
    """Reconcile both sides and search them for gaps once for all ``runs``.

    A window takes or leaves whole days, so a key has the same status in every
    run that judges it, and a hole is the same in every run that judges both
    its ends.  Only a business's span and number of reported days differ; holes
    hold them for each window.  The columns must include ``cut_date``.
    """
    spark = source.sparkSession
    windows = sorted({(r.history_start, r.settled_end) for r in runs})
    judged = in_window(min(w[0] for w in windows), max(w[1] for w in windows))
    src, pub = kept(source).where(judged), kept(published).where(judged)

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/shared/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/shared/{name}")

    per_day = rc.count_keys(src, pub, key=("cut_date",))
    sums = per_day.agg(*(F.coalesce(F.sum(F.when(in_window(*w), F.col(f"n_{side}"))), F.lit(0)).alias(f"{side}_{i}")
                         for i, w in enumerate(windows) for side in ("source", "published"))).first()
    totals = [{f"rows_{side}": sums[f"{side}_{i}"] for side in ("source", "published")} for i in range(len(windows))]

    keys = staged(rc.reconcile_counts(src.select(*KEY), pub.select(*KEY)).where(F.col("status") != rc.MATCH)
                  .select(*KEY, "status"), "keys")
    days = staged(reported_days(src).select("business_id", "cut_date"), "days")

    def span(window) -> F.Column:
        day = F.when(in_window(*window), F.col("cut_date"))
        return F.struct(F.min(day).alias("first_date"), F.max(day).alias("last_date"),
                        F.count(day).cast("int").alias("reported_days"))

    spans = days.groupBy("business_id").agg(F.array(*map(span, windows)).alias("spans"))
    holes = holes_between(days).join(spans, "business_id")
    return Shared(windows, totals, staged(_rows_in_findings(src, "source", keys, source_columns), "source"),
                  staged(_rows_in_findings(pub, "published", keys, published_columns), "published"), staged(holes, "holes"))


def judge_shared(shared: Shared, run: Run, write: Callable[[str, DataFrame], object]) -> dict[str, int]:
    """The tables and figures of :func:`judge` for one of the runs that ``shared`` was made for."""
    window = (run.history_start, run.settled_end)
    at = shared.windows.index(window)
    figures = dict(shared.totals[at])
    for name, rows, missing in (("source", shared.source, rc.MISSING_IN_PUBLISHED),
                                ("published", shared.published, rc.MISSING_IN_SOURCE)):
        figures |= _observed(rows.where(in_window(*window)), lambda df, name=name: write(name, df), **{
            finding: F.count_if(F.col("finding") == finding) for finding in (missing, f"mismatch_rows_{name}")})
    holes = shared.holes.where(in_window(*window) & in_window(*window, "next_date"))
    return figures | _judge_gaps(
        holes.select("business_id", "cut_date", "next_date", F.col("spans")[at].alias("span"))
        .select("business_id", "cut_date", "next_date", "span.*"), run, write)


def summary(spark, run: Run, figures: dict[str, int]) -> DataFrame:
    """One row per finding, with the range the run judged."""
    return spark.createDataFrame(
        [(run.run_date, run.history_start, run.settled_end, name, figures[name]) for name in SUMMARY_ORDER],
        SUMMARY_SCHEMA)


def run_folder(root: str, report_format: str, run_date: dt.date, month_names) -> str:
    """``<root>/<format>/<yyyy>/<MM_Month>/<dd>``: the folder of one run day."""
    month = f"{run_date.month:02d}_{month_names[run_date.month - 1]}"
    return f"{root.rstrip('/')}/{report_format}/{run_date.year:04d}/{month}/{run_date.day:02d}"
