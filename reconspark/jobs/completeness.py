"""Completeness jobs: reporting spans, missing days, runs of gaps and volume profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.jobs import common
from reconspark.jobs.oracle_sql import SOURCE_CTE
from reconspark.operators import calendar as cal
from reconspark.operators import completeness as cp
from reconspark.operators.scorecard import company_scorecard
from reconspark.operators import quality as q
from reconspark.operators.conform import kept, source_keys
from reconspark.sources import tables

HISTORY_END = dt.date(2026, 11, 30)


def _keys(spark, data_dir, extra=()):
    return source_keys(tables.trust_reports(spark, data_dir), extra=extra)


def _day_bounds(df: DataFrame):
    row = kept(df).agg(F.min("cut_date").alias("lo"), F.max("cut_date").alias("hi")).first()
    return row["lo"], row["hi"]


def rows_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source lines per (cut-off day, business), repeats included."""
    return q.rows_per_key(_keys(spark, data_dir))


ROWS_PER_KEY_SQL = "WITH " + SOURCE_CTE + """
SELECT cut_date, business_id, count(*) AS n_rows FROM src_kept GROUP BY ALL"""

_DAYS_CTE = "WITH " + SOURCE_CTE + """,
days AS (SELECT DISTINCT business_id, cut_date FROM src_kept),
spans AS (SELECT business_id, min(cut_date) AS first_date, max(cut_date) AS last_date,
                 CAST(count(*) AS INTEGER) AS reported_days FROM days GROUP BY business_id),
spine AS (SELECT business_id, first_date, last_date, reported_days,
                 CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS d FROM spans)"""


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business, every calendar day inside its span with no row."""
    return cp.missing_dates(_keys(spark, data_dir))


MISSING_DATES_SQL = _DAYS_CTE + """
SELECT s.business_id, s.first_date, s.last_date, CAST(s.last_date - s.first_date + 1 AS INTEGER) AS expected_days,
       s.reported_days, s.d AS missing_date
FROM spine s ANTI JOIN days ON days.business_id = s.business_id AND days.cut_date = s.d"""


def missing_dates_since(spark: SparkSession, data_dir: str, since=common.GAP_SINCE) -> DataFrame:
    """Missing days on or after ``since``; spans and counts still cover all history."""
    return cp.missing_dates(_keys(spark, data_dir), since=since)


MISSING_DATES_SINCE_SQL = MISSING_DATES_SQL + " WHERE s.d >= DATE '2022-01-01'"


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: span, expected and reported days, missing days and coverage."""
    return cp.reporting_coverage(_keys(spark, data_dir))


REPORTING_COVERAGE_SQL = _DAYS_CTE + """
SELECT business_id, first_date, last_date, CAST(last_date - first_date + 1 AS INTEGER) AS expected_days,
       reported_days, CAST(last_date - first_date + 1 - reported_days AS INTEGER) AS missing_days,
       reported_days / (last_date - first_date + 1) AS coverage
FROM spans"""


def expected_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of each business's span, marked reported or not, with its rows."""
    return cp.expected_report_days(_keys(spark, data_dir))


EXPECTED_REPORT_DAYS_SQL = _DAYS_CTE + """,
cnt AS (SELECT business_id, cut_date, count(*) AS n FROM src_kept GROUP BY ALL)
SELECT s.business_id, s.d AS report_day, (c.n IS NOT NULL) AS reported, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM spine s LEFT JOIN cnt c ON c.business_id = s.business_id AND c.cut_date = s.d"""


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive missing days per business, with their weekdays."""
    return cp.gap_runs(_keys(spark, data_dir))


GAP_RUNS_SQL = _DAYS_CTE + """,
miss AS (SELECT s.business_id, s.d FROM spine s ANTI JOIN days ON days.business_id = s.business_id AND days.cut_date = s.d),
grp AS (SELECT business_id, d, d - CAST(row_number() OVER (PARTITION BY business_id ORDER BY d) AS INTEGER) AS g FROM miss)
SELECT business_id, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS n_days,
       CAST(count(*) FILTER (WHERE isodow(d) <= 5) AS INTEGER) AS weekdays
FROM grp GROUP BY business_id, g"""


def business_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing report days counted on business days only."""
    keys = _keys(spark, data_dir)
    lo, hi = _day_bounds(keys)
    calendar = common.calendar(spark, data_dir, lo - dt.timedelta(days=7), hi + dt.timedelta(days=7))
    return cp.business_day_gaps(keys, calendar)


_HOLIDAY_DAYS = "(SELECT DISTINCT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)"

BUSINESS_DAY_GAPS_SQL = _DAYS_CTE + """,
bd AS (SELECT business_id, d FROM spine WHERE isodow(d) <= 5 AND d NOT IN """ + _HOLIDAY_DAYS + """),
stats AS (SELECT bd.business_id, CAST(count(*) AS INTEGER) AS expected_days,
                 CAST(count(days.cut_date) AS INTEGER) AS reported_days
          FROM bd LEFT JOIN days ON days.business_id = bd.business_id AND days.cut_date = bd.d GROUP BY bd.business_id)
SELECT bd.business_id, st.expected_days, st.reported_days, bd.d AS missing_date
FROM bd JOIN stats st USING (business_id)
WHERE NOT EXISTS (SELECT 1 FROM days WHERE days.business_id = bd.business_id AND days.cut_date = bd.d)"""


def silent_businesses(spark: SparkSession, data_dir: str, run_date=common.RUN_DATE,
                      lag_days: int = common.LAG_DAYS) -> DataFrame:
    """Businesses that stopped reporting before the settled end and never closed."""
    bounds = common.run_bounds(spark, data_dir, run_date=run_date, lag_days=lag_days)
    return cp.silent_businesses(_keys(spark, data_dir, extra=("closed",)), bounds.settled_end)


SILENT_BUSINESSES_SQL = "WITH " + SOURCE_CTE + """
SELECT business_id, max(cut_date) AS last_date, CAST(DATE '2026-11-30' - max(cut_date) AS INTEGER) AS days_silent
FROM src_kept WHERE cut_date <= DATE '2026-11-30'
GROUP BY business_id
HAVING max(cut_date) < DATE '2026-11-30' AND coalesce(max(CASE WHEN closed = 1 THEN 1 ELSE 0 END), 0) = 0"""


def stray_dates(spark: SparkSession, data_dir: str, window_start=common.HISTORY_START,
                window_end=HISTORY_END) -> DataFrame:
    """Rows dated outside the history window, and how far each widens its business's span."""
    return cp.stray_dates(_keys(spark, data_dir), window_start, window_end)


STRAY_DATES_SQL = "WITH " + SOURCE_CTE + """,
cnt AS (SELECT business_id, cut_date, count(*) AS n FROM src_kept GROUP BY ALL),
span AS (SELECT business_id, min(cut_date) AS lo, max(cut_date) AS hi FROM cnt
         WHERE cut_date BETWEEN DATE '2016-01-01' AND DATE '2026-11-30' GROUP BY ALL)
SELECT c.business_id, c.cut_date, c.n AS n_rows,
       CAST(CASE WHEN c.cut_date < s.lo THEN s.lo - c.cut_date WHEN c.cut_date > s.hi THEN c.cut_date - s.hi END AS INTEGER)
         AS span_days_added
FROM cnt c LEFT JOIN span s USING (business_id)
WHERE NOT (c.cut_date BETWEEN DATE '2016-01-01' AND DATE '2026-11-30')"""


def business_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business and month: lines, days, busiest day, share of the month's lines."""
    return q.business_volume_profile(_keys(spark, data_dir))


BUSINESS_VOLUME_PROFILE_SQL = "WITH " + SOURCE_CTE + """,
daily AS (SELECT business_id, cut_date, count(*) AS n FROM src_kept GROUP BY ALL),
m AS (SELECT business_id, CAST(date_trunc('month', cut_date) AS DATE) AS month, CAST(sum(n) AS BIGINT) AS n_rows,
             CAST(count(*) AS INTEGER) AS n_days, CAST(max(n) AS BIGINT) AS max_lines_per_day FROM daily GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY month) AS share FROM m"""


def month_end_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last day number of each month holding reports, with its rows."""
    return q.month_end_days(tables.trust_reports(spark, data_dir))


MONTH_END_DAYS_SQL = """
SELECT CAST(year(cut_date) AS INTEGER) AS year, CAST(month(cut_date) AS INTEGER) AS month,
       CAST(day(last_day(min(cut_date))) AS INTEGER) AS last_day, count(*) AS n_rows
FROM trust_reports WHERE cut_date IS NOT NULL GROUP BY 1, 2"""


def rows_in_date_range(spark: SparkSession, data_dir: str, start="2020-02-01", end="2020-02-29") -> DataFrame:
    """Per day of an inclusive range: rows and distinct businesses, any time of day."""
    return q.rows_in_date_range(tables.trust_reports(spark, data_dir), start, end)


ROWS_IN_DATE_RANGE_SQL = """
SELECT CAST(cut_date AS DATE) AS cut_day, count(*) AS n_rows, count(DISTINCT business_id) AS n_businesses
FROM trust_reports WHERE cut_date >= TIMESTAMP '2020-02-01 00:00:00' AND cut_date < TIMESTAMP '2020-03-01 00:00:00'
GROUP BY 1"""


def _ranges(spark, data_dir):
    return kept(_keys(spark, data_dir)).groupBy("business_id").agg(
        F.min("cut_date").alias("range_start"), F.max("cut_date").alias("range_end"))


def year_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's reporting range split into clipped calendar-year periods."""
    return cal.year_periods(_ranges(spark, data_dir)).select("business_id", "period_start", "period_end")


YEAR_PERIODS_SQL = _DAYS_CTE + """,
y AS (SELECT business_id, first_date, last_date,
             CAST(unnest(generate_series(date_trunc('year', first_date), date_trunc('year', last_date), INTERVAL 1 YEAR)) AS DATE) AS ys
      FROM spans)
SELECT business_id, greatest(ys, first_date) AS period_start,
       least(CAST(ys + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE), last_date) AS period_end FROM y"""


def month_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's reporting range split into clipped calendar-month periods."""
    return cal.month_periods(_ranges(spark, data_dir)).select("business_id", "period_start", "period_end")


MONTH_PERIODS_SQL = _DAYS_CTE + """,
y AS (SELECT business_id, first_date, last_date,
             CAST(unnest(generate_series(date_trunc('month', first_date), date_trunc('month', last_date), INTERVAL 1 MONTH)) AS DATE) AS ms
      FROM spans)
SELECT business_id, greatest(ms, first_date) AS period_start, least(last_day(ms), last_date) AS period_end FROM y"""


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with source lines loaded after the run that first judged their day."""
    keys = _keys(spark, data_dir, extra=("loaded_at",))
    lo, hi = _day_bounds(keys)
    calendar = common.calendar(spark, data_dir, lo - dt.timedelta(days=7), hi + dt.timedelta(days=40))
    return cp.late_corrections(keys, calendar)


LATE_CORRECTIONS_SQL = "WITH " + SOURCE_CTE + """,
h AS (SELECT DISTINCT holiday_date FROM holidays WHERE holiday_date IS NOT NULL),
bounds AS (SELECT min(cut_date) AS lo, max(cut_date) AS hi FROM src_kept),
days AS (SELECT CAST(unnest(generate_series(lo, hi + 40, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds),
bd AS (SELECT d FROM days WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday_date FROM h)),
settle AS (SELECT x.d AS cut_date, (SELECT b.d FROM bd b WHERE b.d > x.d ORDER BY b.d LIMIT 1 OFFSET 1) AS settle_day
           FROM (SELECT DISTINCT cut_date AS d FROM src_kept) x)
SELECT s.cut_date, s.business_id, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(s.loaded_at AS DATE) > t.settle_day) AS n_late, t.settle_day,
       max(s.loaded_at) FILTER (WHERE CAST(s.loaded_at AS DATE) > t.settle_day) AS last_loaded_at
FROM src_kept s JOIN settle t USING (cut_date)
GROUP BY s.cut_date, s.business_id, t.settle_day
HAVING count(*) FILTER (WHERE CAST(s.loaded_at AS DATE) > t.settle_day) > 0"""


def company_reporting_scorecard(spark: SparkSession, data_dir: str, history_start=common.HISTORY_START,
                                settled_end=HISTORY_END) -> DataFrame:
    """Per month and trust company: daily reports due, made, late and missing over the settled history."""
    reports = common.source(spark, data_dir, extra=("loaded_at",)).where(
        F.col("cut_date").between(F.lit(history_start), F.lit(settled_end)))
    calendar = common.calendar(spark, data_dir, history_start, settled_end + dt.timedelta(days=40))
    return company_scorecard(reports, calendar)


COMPANY_REPORTING_SCORECARD_SQL = "WITH " + SOURCE_CTE.replace(
    "src AS (\n    SELECT", "src AS (\n    SELECT loaded_at,", 1) + """,
bd AS (SELECT CAST(d AS DATE) AS d, row_number() OVER (ORDER BY d) AS no
       FROM unnest(generate_series(DATE '2016-01-01', DATE '2027-01-10', INTERVAL 1 DAY)) t(d)
       WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM holidays)),
days AS (
    SELECT business_id, cut_date, CAST(min(loaded_at) AS DATE) AS loaded,
           min((entity_type, entity_code)) FILTER (WHERE entity_type IS NOT NULL AND entity_code IS NOT NULL) AS pair
    FROM src_kept WHERE cut_date BETWEEN DATE '2016-01-01' AND DATE '2026-11-30' GROUP BY ALL
),
due AS (
    SELECT s.business_id, CAST(s.d AS DATE) AS d, days.loaded,
           last_value(days.pair IGNORE NULLS) OVER (PARTITION BY s.business_id ORDER BY s.d) AS pair
    FROM (SELECT business_id, unnest(generate_series(min(cut_date), max(cut_date), INTERVAL 1 DAY)) AS d
          FROM days GROUP BY business_id) s
    LEFT JOIN days ON days.business_id = s.business_id AND days.cut_date = s.d
),
settled AS (SELECT x.d, b.d AS settle_day FROM (SELECT d, (SELECT count(*) FROM bd WHERE bd.d <= u.d) AS seen
            FROM (SELECT DISTINCT d FROM due) u) x JOIN bd b ON b.no = x.seen + 2)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, pair[1] AS entity_type, pair[2] AS entity_code,
       count(DISTINCT business_id) AS n_businesses, count(*) AS due_days, count(loaded) AS reported_days,
       count(*) FILTER (WHERE loaded > settle_day) AS late_days, count(*) FILTER (WHERE loaded IS NULL) AS missing_days,
       (count(loaded) - count(*) FILTER (WHERE loaded > settle_day)) / count(*) AS on_time_share
FROM due JOIN settled USING (d) GROUP BY ALL"""
