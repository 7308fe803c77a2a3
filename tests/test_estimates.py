"""Estimates checked against exact brute-force answers over the full sf0.01 tables."""

import datetime as dt

import pytest

from reconspark.jobs import common, reconciliation, runs
from reconspark.operators import anomalies
from reconspark.operators.conform import kept, published_keys, source_keys
from reconspark.sources import tables


@pytest.fixture(scope="module")
def sides(spark, sf01):
    src = kept(source_keys(tables.trust_reports(spark, sf01), extra=("business_type",)))
    pub = kept(published_keys(common.records(spark, sf01)))
    return src, pub


def daily(spark, counts):
    """Made-up report lines: ``(business, day of January, lines, closed)``."""
    rows = [(dt.date(2026, 1, day), business, closed) for business, day, n, closed in counts for _ in range(n)]
    return spark.createDataFrame(rows, "cut_date date, business_id long, closed int")


def test_unusual_days_are_outliers_and_unpublished_days(spark):
    steady = [(1, d, 10 + d % 2, 0) for d in range(1, 29)]
    source = daily(spark, steady + [(1, 29, 40, 0), (2, 1, 3, 0), (2, 2, 4, 0), (2, 3, 3, 0)])
    published = daily(spark, steady[1:] + [(1, 29, 10, 0), (2, 1, 3, 0), (2, 2, 3, 0), (2, 3, 3, 0), (3, 1, 2, 0)])
    found = {(r.business_id, r.cut_date.day, r.side, r.n_rows) for r in anomalies.unusual_daily_counts(source, published).collect()}
    assert found == {(1, 29, "source", 40), (1, 1, "published", 0), (3, 1, "source", 0)}


def test_forecast_finds_weekday_pattern_of_open_businesses(spark):
    mondays = [(1, d, 5 if dt.date(2026, 1, d).weekday() == 0 else 2, 0) for d in range(1, 32)]
    source = daily(spark, [*mondays, (2, 1, 3, 0), (2, 2, 3, 1), (3, 1, 4, 0)])
    rows = anomalies.forecast_report_volume(source, "2026-01-31").collect()
    assert {r.business_id for r in rows} == {1, 3} and len(rows) == 2 * 28
    for r in rows:
        if r.business_id == 1:
            assert abs(r.expected_lines - (5 if r.forecast_date.weekday() == 0 else 2)) < 1e-9
        else:
            assert (r.expected_lines > 0) == (r.forecast_date.weekday() == dt.date(2026, 1, 1).weekday())


def test_rerun_replaces_findings_that_are_now_empty(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    first = {r.finding: r for r in runs.write_findings(spark, tables, output_root=scratch).collect()}
    again = {r.finding: r for r in runs.write_findings(spark, tables, output_root=scratch, gap_since="2030-01-01").collect()}
    assert first["gaps_since"].written and again["gaps_since"].n_rows == 0
    assert all(r.written == (r.n_rows > 0) for r in [*first.values(), *again.values()])


def test_rejected_rows_go_back_with_their_original_values(spark, odd):
    rows = reconciliation.reject_quarantine_rows(spark, odd)
    counts = {(r.side, r.reason): r["count"] for r in rows.groupBy("side", "reason").count().collect()}
    assert counts == {(r.side, r.reason): r.n_rows for r in reconciliation.reject_null_keys(spark, odd).collect()}
    unread = rows.where("side = 'published' and reason = 'null_cut_date' and cut_date is not null")
    assert unread.count() > 0 and rows.where("side = 'source' and reason = 'null_cut_date' and cut_date is not null").count() == 0
