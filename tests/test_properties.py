"""Laws of the operators, checked over generated inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from reconspark.operators import quality
from reconspark.operators import reconcile as rc
from reconspark.operators.calendar import period_list
from reconspark.operators.completeness import missing_dates, reporting_coverage

day = st.dates(min_value=dt.date(2023, 12, 1), max_value=dt.date(2024, 2, 15))
rows = st.lists(st.tuples(day, st.integers(1, 4)), min_size=0, max_size=25)


@settings(max_examples=8, deadline=None)
@given(src=rows, pub=rows)
def test_swapping_sides_negates_difference(spark, src, pub):
    schema = "cut_date date, business_id bigint"
    s = spark.createDataFrame(src, schema)
    p = spark.createDataFrame(pub, schema)
    ab = {(r.cut_date, r.business_id): r for r in rc.reconcile_counts(s, p).collect()}
    ba = {(r.cut_date, r.business_id): r for r in rc.reconcile_counts(p, s).collect()}
    assert ab.keys() == ba.keys()
    swap = {"missing_in_published": "missing_in_source", "missing_in_source": "missing_in_published"}
    for k, r in ab.items():
        assert ba[k].difference == -r.difference
        assert ba[k].status == swap.get(r.status, r.status)
    assert sum(r.n_source for r in ab.values()) == len(src)


@settings(max_examples=8, deadline=None)
@given(src=rows)
def test_gap_rows_equal_expected_minus_reported(spark, src):
    s = spark.createDataFrame(src, "cut_date date, business_id bigint")
    gaps = missing_dates(s).groupBy("business_id").count().collect()
    per = {r["business_id"]: r["count"] for r in gaps}
    for r in reporting_coverage(s).collect():
        assert per.get(r.business_id, 0) == r.expected_days - r.reported_days
    # Brute force: calendar days inside each business's span without a row.
    by = {}
    for d, b in src:
        by.setdefault(b, set()).add(d)
    want = sum(((max(v) - min(v)).days + 1 - len(v)) for v in by.values())
    assert sum(per.values()) == want


@given(a=st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 1, 1)),
       n=st.integers(0, 2000), unit=st.sampled_from(["year", "month"]))
def test_periods_tile_any_range(a, n, unit):
    b = a + dt.timedelta(days=n)
    periods = period_list(a, b, unit)
    assert periods[0][0] == a and periods[-1][1] == b
    for (s1, e1), (s2, _) in zip(periods, periods[1:]):
        assert s2 == e1 + dt.timedelta(days=1)


def test_repeated_lines_are_dealt_out_by_their_number(spark):
    lines = spark.range(1000).selectExpr("if(id < 10, 0, id) AS a", "if(id % 2 = 0, null, 'x') AS b")
    found = quality.duplicate_report_lines(lines, task_lines=50)
    assert sorted((r.a, r.b or "", r.n_copies) for r in found.collect()) == [(0, "", 5), (0, "x", 5)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert quality.duplicate_report_lines(lines, task_lines=50).rdd.getNumPartitions() == 20
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
