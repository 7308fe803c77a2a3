"""Runs over small made-up tables: figures against details, reruns, restarts and rejected values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reconspark.jobs import runs
from reconspark.plans import validation as v
from reconspark.sinks.history import FindingsHistory

FIRST, LAST = dt.date(2026, 11, 23), dt.date(2026, 11, 27)


@pytest.fixture()
def tables(spark, sf01, scratch):
    """The given tables, with few rows, so that a test may change them."""
    for name in ("holidays", "run_log"):
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    recent = F.col("cut_date") >= F.lit("2026-10-01").cast("timestamp_ntz")
    spark.read.parquet(f"{sf01}/trust_reports.parquet").where(recent | F.col("cut_date").isNull()).write.parquet(
        f"{scratch}/trust_reports.parquet")
    spark.read.parquet(f"{sf01}/portal_pages.parquet").where("period_start = '2026-01-01'").write.parquet(
        f"{scratch}/portal_pages.parquet")
    return scratch


def details_per_finding(history):
    return {(r.run_date, r.finding): r["count"] for table in ("source", "published", "gaps")
            for r in history.details(table).groupBy("run_date", "finding").count().collect()}


def test_history_keeps_details_that_match_its_figures(spark, tables):
    found = runs.findings_history(spark, tables, FIRST, LAST, history_root=f"{tables}/history").collect()
    figures = {(r.run_date, r.finding): r.n_rows for r in found}
    assert len({day for day, _ in figures}) >= 4
    details = details_per_finding(FindingsHistory(spark, f"{tables}/history"))
    kinds = ("missing_in_published", "missing_in_source", "mismatch_rows_source", "mismatch_rows_published", "gaps_since")
    assert details == {k: n for k, n in figures.items() if k[1] in kinds}


def test_runs_that_share_a_pass_find_what_each_finds_alone(spark, tables):
    src, pub, _ = runs._staged_sides(spark, tables, f"{tables}/sides")
    some = [v.Run(i, LAST, dt.date(2026, *start), dt.date(2026, *end), dt.date(2026, *since)) for i, (start, end, since) in
            enumerate([((1, 1), (11, 23), (1, 1)), ((10, 12), (11, 20), (11, 2)), ((1, 1), (11, 25), (10, 20))])]
    columns = (runs.SOURCE_DETAIL, runs.PUBLISHED_DETAIL)
    shared = v.share(src, pub, some, *columns, f"{tables}/together")

    def found(judge):
        tables_of = {}
        figures = judge(lambda name, df: tables_of.update({name: sorted(map(repr, df.collect()))}))
        return figures, tables_of

    for run in some:
        alone = found(lambda write, run=run: v.judge(src, pub, run, *columns, f"{tables}/alone-{run.run_id}", write))
        assert all(alone[1].values())
        assert found(lambda write, run=run: v.judge_shared(shared, run, write)) == alone


def test_the_sides_are_reconciled_once_for_all_runs(spark, tables, monkeypatch):
    passes, once = [], v.rc.reconcile_counts
    monkeypatch.setattr(v.rc, "reconcile_counts", lambda *a, **kw: passes.append(1) or once(*a, **kw))
    runs.findings_history(spark, tables, FIRST, LAST, history_root=f"{tables}/history")
    assert len(passes) == 1


def test_a_rerun_that_finds_nothing_clears_its_own_day_only(spark, tables):
    root = f"{tables}/history"
    before = runs.findings_history(spark, tables, FIRST, LAST, history_root=root).collect()
    spark.read.parquet(f"{tables}/trust_reports.parquet").limit(0).write.parquet(f"{tables}/none/trust_reports.parquet")
    pages = spark.read.parquet(f"{tables}/portal_pages.parquet")
    pages.withColumns({"body": F.lit("[]"), "page_offset": F.lit(0).cast("bigint")}).write.parquet(
        f"{tables}/none/portal_pages.parquet")
    for name in ("holidays", "run_log"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tables}/none/{name}.parquet")
    after = runs.findings_history(spark, f"{tables}/none", LAST, LAST, history_root=root).collect()
    assert sorted(after) == sorted(r for r in before if r.run_date != LAST)
    assert LAST not in {day for day, _ in details_per_finding(FindingsHistory(spark, root))}


def test_a_stopped_attempt_is_never_seen(spark, scratch):
    history = FindingsHistory(spark, f"{scratch}/history")
    rows = spark.createDataFrame([(1, "gaps_since")], "business_id bigint, finding string")
    history.write("gaps", rows, "F", FIRST, "one")
    history.commit("F", FIRST, 1, "one", {"gaps_since": 1, "gaps_total": 0})
    history.write("gaps", rows.union(rows), "F", FIRST, "stopped")
    assert [r.n_rows for r in history.figures().collect()] == [1] and history.details("gaps").count() == 1
    history.write("gaps", rows.union(rows), "F", FIRST, "two")
    history.commit("F", FIRST, 2, "two", {"gaps_since": 2})
    assert [r.n_rows for r in history.figures().collect()] == [2] and history.details("gaps").count() == 2


def test_rejected_rows_of_a_run_keep_the_offending_value(spark, sf01, scratch):
    summary = {r.finding: r.n_rows for r in runs.validate_sources(spark, sf01, output_root=scratch).collect()}
    rejected = spark.read.parquet(f"{scratch}/*/*/*/*/rejected/source")
    assert rejected.count() == summary["rejected_source"] > 0
    wrong = rejected.where("reason = 'null_business_id' AND raw_business_id IS NOT NULL")
    assert wrong.count() > 0 and wrong.where("raw_business_id BETWEEN 0 AND 4294967295").count() == 0
