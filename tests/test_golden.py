"""Hand-derived cases: small rows built here, including odd ones, with expected results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reconspark.functions.dates import date_serial, serial_key, weekdays_between
from reconspark.functions.parsing import iso_timestamp_text, leading_iso_day, uint16_text, uint32_text
from reconspark.operators import reconcile as rc
from reconspark.operators.calendar import BusinessCalendar, period_table
from reconspark.operators.completeness import gap_runs, missing_dates
from reconspark.operators.conform import conform_published

D = dt.date


def _sides(spark):
    src = spark.createDataFrame(
        [(D(2021, 12, 29), 100, 1), (D(2022, 1, 3), 100, 1), (D(2022, 1, 3), 100, 2), (D(2022, 1, 4), 100, 1),
         (D(2022, 1, 3), 200, 1), (D(2022, 1, 3), 200, 2), (D(2022, 1, 4), 200, 1), (D(2022, 1, 4), 300, 1)],
        "cut_date date, business_id bigint, participation_type int")
    pub = spark.createDataFrame(
        [(D(2021, 12, 29), 100, 1), (D(2022, 1, 3), 100, 1), (D(2022, 1, 4), 100, 9), (D(2022, 1, 4), 200, 1),
         (D(2022, 1, 4), 200, 1), (D(2022, 1, 4), 200, 1), (D(2022, 1, 4), 300, 1), (D(2022, 1, 5), 400, 1)],
        "cut_date date, business_id bigint, participation_type int")
    return src, pub


def test_reconciliation_golden(spark):
    src, pub = _sides(spark)
    got = {tuple(r) for r in rc.reconcile_counts(src, pub).collect()}
    assert got == {
        (D(2021, 12, 29), 100, 1, 1, 0, "match"),
        (D(2022, 1, 3), 100, 2, 1, 1, "count_mismatch"),
        (D(2022, 1, 3), 200, 2, 0, 2, "missing_in_published"),
        (D(2022, 1, 4), 100, 1, 1, 0, "match"),
        (D(2022, 1, 4), 200, 1, 3, -2, "count_mismatch"),
        (D(2022, 1, 4), 300, 1, 1, 0, "match"),
        (D(2022, 1, 5), 400, 0, 1, -1, "missing_in_source"),
    }


def test_detail_rows_golden(spark):
    src, pub = _sides(spark)
    recon = rc.reconcile_counts(src, pub)
    cols = ("cut_date", "business_id", "participation_type")
    assert rc.rows_missing_in_published(src, recon, cols).count() == 2
    assert rc.rows_missing_in_source(pub, recon, cols).count() == 1
    assert rc.mismatch_rows(pub, recon, cols).count() == 4
    assert rc.mismatch_rows(src, recon, cols).count() == 3


def test_null_keys_never_reconciled(spark):
    src = spark.createDataFrame([(None, 1), (D(2024, 1, 1), None), (D(2024, 1, 1), 5)], "cut_date date, business_id bigint")
    pub = spark.createDataFrame([], "cut_date date, business_id bigint")
    rows = rc.reconcile_counts(src, pub).collect()
    assert [(r.cut_date, r.business_id, r.status) for r in rows] == [(D(2024, 1, 1), 5, "missing_in_published")]


def test_empty_side_gives_all_missing(spark):
    src, _ = _sides(spark)
    empty = spark.createDataFrame([], src.schema)
    statuses = {r.status for r in rc.reconcile_counts(src, empty).collect()}
    assert statuses == {"missing_in_published"}


def test_gaps_golden_and_since_cut(spark):
    src, _ = _sides(spark)
    got = sorted(tuple(r) for r in missing_dates(src, since=D(2022, 1, 1)).collect())
    assert got == [(100, D(2021, 12, 29), D(2022, 1, 4), 7, 3, D(2022, 1, 1)),
                   (100, D(2021, 12, 29), D(2022, 1, 4), 7, 3, D(2022, 1, 2))]
    assert missing_dates(src).where("business_id = 100").count() == 4


def test_gap_free_input_gives_typed_empty_table(spark):
    src = spark.createDataFrame([(D(2024, 1, 1), 1), (D(2024, 1, 2), 1)], "cut_date date, business_id bigint")
    out = missing_dates(src)
    assert out.count() == 0
    assert out.schema.simpleString() == (
        "struct<business_id:bigint,first_date:date,last_date:date,expected_days:int,reported_days:int,"
        "missing_date:date>")


def test_gap_runs_weekdays(spark):
    # 2024-01-05 is a Friday; the run 2024-01-06..2024-01-10 holds Mon-Wed.
    src = spark.createDataFrame([(D(2024, 1, 5), 1), (D(2024, 1, 11), 1)], "cut_date date, business_id bigint")
    assert [tuple(r) for r in gap_runs(src).collect()] == [(1, D(2024, 1, 6), D(2024, 1, 10), 5, 3)]


HOLIDAYS = [D(2023, 12, 25), D(2024, 1, 1), D(2024, 1, 8), D(2024, 3, 25), D(2024, 3, 28), D(2024, 3, 29)]


@pytest.fixture()
def calendar(spark):
    # Two names on one date must not duplicate anything.
    rows = [(d, "Holiday") for d in HOLIDAYS] + [(D(2024, 1, 1), "Another name")]
    hol = spark.createDataFrame(rows, "holiday_date date, holiday_name string")
    return BusinessCalendar(spark, hol, D(2023, 10, 1), D(2024, 6, 30))


@pytest.mark.parametrize("run_date,is_bd,t2,window_start", [
    ("2024-01-02", True, "2023-12-28", "2023-12-28"),
    ("2024-01-04", True, "2024-01-02", "2023-12-30"),
    ("2024-01-05", True, "2024-01-03", "2024-01-03"),
    ("2024-01-06", False, "2024-01-04", "2024-01-04"),
    ("2024-01-08", False, "2024-01-04", "2024-01-04"),
    ("2024-01-09", True, "2024-01-04", "2024-01-04"),
    ("2024-01-11", True, "2024-01-09", "2024-01-06"),
    ("2024-04-01", True, "2024-03-26", "2024-03-23"),
    ("2024-04-03", True, "2024-04-01", "2024-03-28"),
])
def test_business_days(spark, calendar, run_date, is_bd, t2, window_start):
    day = D.fromisoformat(run_date)
    assert calendar.is_business_day(day) is is_bd
    assert calendar.nth_business_day_before(day, 2) == D.fromisoformat(t2)
    assert calendar.nth_business_day_before(day, 3) + dt.timedelta(days=1) == D.fromisoformat(window_start)


def test_calendar_dimension_has_one_row_per_day(spark, calendar):
    assert calendar.df.count() == calendar.n_days
    row = calendar.df.where(F.col("calendar_day") == F.lit(D(2024, 1, 1))).first()
    assert row.is_holiday and row.holiday_name == "Another name" and not row.is_business_day


@pytest.mark.parametrize("unit,start,end,expected", [
    ("year", "2016-01-01", "2017-03-10", [("2016-01-01", "2016-12-31"), ("2017-01-01", "2017-03-10")]),
    ("year", "2023-01-01", "2023-12-31", [("2023-01-01", "2023-12-31")]),
    ("year", "2023-03-15", "2024-06-30", [("2023-03-15", "2023-12-31"), ("2024-01-01", "2024-06-30")]),
    ("month", "2024-02-10", "2024-03-05", [("2024-02-10", "2024-02-29"), ("2024-03-01", "2024-03-05")]),
    ("year", "2024-02-10", "2024-01-05", []),
])
def test_periods_tile(spark, unit, start, end, expected):
    got = sorted((r.period_start.isoformat(), r.period_end.isoformat())
                 for r in period_table(spark, start, end, unit).collect())
    assert got == expected


def test_serials_and_keys(spark):
    df = spark.createDataFrame([(D(2016, 1, 1),), (D(2024, 1, 1),), (D(2079, 6, 5),)], "d date")
    got = [r[0] for r in df.select(date_serial("d")).collect()]
    assert got == [42370, 45292, 65536]
    assert df.select(serial_key("d", F.lit(100))).collect()[1][0] == "45292100"


def test_value_rules_never_raise(spark):
    raw = ["5", "5.0", "65535", "5.9", "-1", "70000", "x", None, "", "1,0", "N/D"]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    got = [r[0] for r in df.select(uint16_text("v")).collect()]
    assert got == [5, 5, 65535, None, None, None, None, None, None, None, None]
    big = spark.createDataFrame([("4294967295",), ("4294967296",), ("99999999999999999999999",)], "v string")
    assert [r[0] for r in big.select(uint32_text("v")).collect()] == [4294967295, None, None]


def test_dates_from_text(spark):
    raw = ["2024-01-05T00:00:00.000", "2024-02-30", "2024/01/05", "2017-07-20", "2024-01-05T25:00:00", None]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    days = [r[0] for r in df.select(leading_iso_day("v")).collect()]
    assert days == [D(2024, 1, 5), None, None, D(2017, 7, 20), D(2024, 1, 5), None]
    ts = [r[0] for r in df.select(iso_timestamp_text("v")).collect()]
    assert ts[0] == dt.datetime(2024, 1, 5) and ts[1] is None and ts[2] is None and ts[4] is None


def test_published_rows_flag_unkeyable(spark):
    recs = spark.createDataFrame(
        [("2024-01-05T00:00:00.000", "5", "27.0", "6", None, "123", "N/D"),
         ("2024/01/05", "5", "1", "6", "61", "123", "1")],
        "cutoff_date string, entity_kind string, entity_code string, business_kind string, "
        "business_subkind string, business_code string, participation_kind string")
    rows = conform_published(recs).collect()
    assert rows[0].entity_code == 27 and rows[0].participation_type is None and not rows[0].rejected
    assert rows[1].rejected


def test_weekdays_between_matches_brute_force(spark):
    start = D(2023, 12, 20)
    pairs = [(start + dt.timedelta(days=i), start + dt.timedelta(days=i + j)) for i in range(9) for j in range(-1, 16)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(weekdays_between("a", "b")).collect()]
    want = [sum(1 for k in range((b - a).days + 1) if (a + dt.timedelta(days=k)).weekday() < 5) if b >= a else 0
            for a, b in pairs]
    assert got == want
