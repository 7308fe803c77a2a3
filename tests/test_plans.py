"""Plan shapes: one exchange for counting, pushed-down filters, no products or Python in core paths."""

import re

import pytest

from reconspark.jobs import calendars, completeness, reconciliation
from reconspark.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconcile_counts_uses_one_hash_exchange(spark, sf01):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reconciliation.reconcile_counts(spark, sf01))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange counts both sides' keys; the only other one looks for repeated portal pages.
    assert plan.count("Exchange hashpartitioning(cut_date") == 1
    assert plan.count("Exchange hashpartitioning(resource_id") <= 1
    assert plan.count("Exchange hashpartitioning(") <= 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_missing_dates_window_follows_one_business_exchange(spark, sf01):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(completeness.missing_dates(spark, sf01))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Window" in plan


def test_settled_rows_filter_reaches_the_scan(spark, sf01):
    plan = _plan(calendars.settled_rows(spark, sf01))
    assert "PushedFilters: [IsNotNull(cut_date), GreaterThanOrEqual(cut_date" in plan


def test_key_only_jobs_read_only_key_columns(spark, sf01):
    plan = _plan(reconciliation.reconcile_counts(spark, sf01))
    scan = [line for line in plan.splitlines() if "trust_reports" in line and "ReadSchema" in line]
    assert scan and all("participation_type" not in line and "loaded_at" not in line for line in scan)


@pytest.mark.parametrize("job", [
    reconciliation.reconcile_counts, reconciliation.mismatch_rows_source, reconciliation.attribute_mismatches,
    completeness.missing_dates, completeness.business_day_gaps, calendars.run_schedule,
])
def test_no_python_or_products_in_core_jobs(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def _moved_bodies(df) -> list[str]:
    """Steps of the plan that sort, shuffle, broadcast or window page bodies."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        steps = df._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    found = re.findall(r"\(\d+\) (\w+)[^\n]*\n(?:Left keys[^\n]*\n)?(?:Input \[\d+\]: \[(.*?)\]\n)?", steps)
    assert any(inputs for _, inputs in found)
    return [name for name, inputs in found if "body#" in inputs and name in ("Exchange", "Sort", "Window", "BroadcastExchange")]


@pytest.mark.parametrize("job", [
    reconciliation.reconcile_counts, reconciliation.mismatch_rows_published, reconciliation.rows_missing_in_source,
    
])
def test_page_bodies_are_parsed_once_and_never_moved(spark, sf01, job):
    df = job(spark, sf01)
    assert _moved_bodies(df) == [] and _plan(df).count("Generate posexplode") == 1


def test_a_moved_page_body_is_noticed(spark, sf01):
    pages = tables.portal_pages(spark, sf01)
    assert _moved_bodies(pages.repartition("page_id").sortWithinPartitions("page_offset")) == ["Exchange", "Sort"]
