"""Calendar jobs: business days, run schedules, settled windows and date labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.functions.dates import iso_day, is_weekend, month_label
from reconspark.jobs import common
from reconspark.operators.calendar import day_reason
from reconspark.sources import tables


def _holiday_dates(spark, data_dir) -> DataFrame:
    return (
        tables.holidays(spark, data_dir).where(F.col("holiday_date").isNotNull())
        .groupBy("holiday_date")
        .agg(F.array_sort(F.collect_set("holiday_name")).alias("holiday_names"))
    )


def business_calendar(spark: SparkSession, data_dir: str, start="2015-01-01", end="2027-12-31") -> DataFrame:
    """One row per day: weekend, holiday and business-day flags, first holiday name, running number."""
    return common.calendar(spark, data_dir, start, end).df


BUSINESS_CALENDAR_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2015-01-01', DATE '2027-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
h AS (SELECT holiday_date, min(holiday_name) AS name FROM holidays WHERE holiday_date IS NOT NULL GROUP BY 1),
f AS (SELECT d, isodow(d) >= 6 AS is_weekend, h.name IS NOT NULL AS is_holiday, h.name AS holiday_name
      FROM days LEFT JOIN h ON h.holiday_date = d)
SELECT d AS calendar_day, is_weekend, is_holiday, (NOT is_weekend AND NOT is_holiday) AS is_business_day, holiday_name,
       CAST(coalesce(sum(CASE WHEN NOT is_weekend AND NOT is_holiday THEN 1 ELSE 0 END)
            OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS prior_business_days
FROM f"""


def _report_days(spark, data_dir) -> DataFrame:
    reports = tables.trust_reports(spark, data_dir).where(F.col("cut_date").isNotNull())
    return reports.groupBy(F.to_date("cut_date").alias("cut_day")).agg(F.count(F.lit(1)).alias("n_rows"))


def tag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source report day: rows, holiday flag and the day's holiday names.

    Rows are counted per day before meeting the holidays, so a date listed
    with two names never duplicates report rows.
    """
    days = _report_days(spark, data_dir)
    hol = _holiday_dates(spark, data_dir)
    joined = days.join(hol, days["cut_day"] == hol["holiday_date"], "left")
    return joined.select(
        "cut_day", "n_rows", F.col("holiday_date").isNotNull().alias("is_holiday"),
        F.coalesce(F.col("holiday_names"), F.array().cast("array<string>")).alias("holiday_names"),
    )


TAG_HOLIDAYS_SQL = """
WITH d AS (SELECT CAST(cut_date AS DATE) AS cut_day, count(*) AS n_rows FROM trust_reports WHERE cut_date IS NOT NULL GROUP BY 1),
h AS (SELECT holiday_date, list_sort(list(DISTINCT holiday_name)) AS names FROM holidays WHERE holiday_date IS NOT NULL GROUP BY 1)
SELECT cut_day, n_rows, h.holiday_date IS NOT NULL AS is_holiday, coalesce(h.names, []) AS holiday_names
FROM d LEFT JOIN h ON h.holiday_date = d.cut_day"""


def business_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source report day: rows, business-day flag and the reason it is not one."""
    days = _report_days(spark, data_dir)
    hol = _holiday_dates(spark, data_dir).select("holiday_date")
    flagged = days.join(hol, days["cut_day"] == hol["holiday_date"], "left").select(
        "cut_day", "n_rows", is_weekend("cut_day").alias("is_weekend"),
        F.col("holiday_date").isNotNull().alias("is_holiday"),
    )
    return flagged.select(
        "cut_day", "n_rows", (~F.col("is_weekend") & ~F.col("is_holiday")).alias("is_business_day"),
        day_reason().alias("reason"),
    )


BUSINESS_DAY_FLAGS_SQL = """
WITH d AS (SELECT CAST(cut_date AS DATE) AS cut_day, count(*) AS n_rows FROM trust_reports WHERE cut_date IS NOT NULL GROUP BY 1),
h AS (SELECT DISTINCT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)
SELECT cut_day, n_rows, NOT (isodow(cut_day) >= 6 OR h.holiday_date IS NOT NULL) AS is_business_day,
       CASE WHEN isodow(cut_day) >= 6 THEN 'weekend' WHEN h.holiday_date IS NOT NULL THEN 'holiday' END AS reason
FROM d LEFT JOIN h ON h.holiday_date = d.cut_day"""


def _run_calendar(spark, data_dir, runs: DataFrame, margin_days: int = 60):
    row = runs.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).first()
    return common.calendar_around(spark, data_dir, row["lo"], row["hi"], margin_days=margin_days)


def business_days_back(spark: SparkSession, data_dir: str, n_values=(1, 2, 3)) -> DataFrame:
    """For each run request, its 1st, 2nd and 3rd business days strictly before the run date."""
    runs = tables.run_log(spark, data_dir).select("run_id", "run_date")
    calendar = _run_calendar(spark, data_dir, runs)
    per_n = runs.withColumn("n", F.explode(F.array(*[F.lit(int(n)) for n in n_values])))
    return calendar.days_back(per_n, "run_date", F.col("n"), "day_back").select("run_id", "run_date", "n", "day_back")


_BD_CTE = """
WITH h AS (SELECT DISTINCT holiday_date FROM holidays WHERE holiday_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-09-01', DATE '2027-03-01', INTERVAL 1 DAY)) AS DATE) AS d),
bd AS (SELECT d FROM days WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday_date FROM h)),
back AS (SELECT r.run_date, b.d, row_number() OVER (PARTITION BY r.run_date ORDER BY b.d DESC) AS n
         FROM (SELECT DISTINCT run_date FROM run_log) r JOIN bd b ON b.d < r.run_date AND b.d >= r.run_date - 30)"""

BUSINESS_DAYS_BACK_SQL = _BD_CTE + """
SELECT l.run_id, l.run_date, CAST(b.n AS INTEGER) AS n, b.d AS day_back
FROM run_log l JOIN back b ON b.run_date = l.run_date WHERE b.n <= 3"""


def incremental_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-off days newly settled on each business run date (touching, non-overlapping windows)."""
    runs = tables.run_log(spark, data_dir).select("run_date").distinct()
    calendar = _run_calendar(spark, data_dir, runs)
    tagged = calendar.tag(runs, "run_date").where("is_business_day").select("run_date")
    ends = calendar.days_back(tagged, "run_date", 2, "window_end")
    starts = calendar.days_back(ends, "run_date", 3, "third_back")
    return starts.select(
        "run_date", F.date_add("third_back", 1).alias("window_start"), "window_end",
        F.datediff("window_end", "third_back").cast("int").alias("n_days"),
    )


INCREMENTAL_WINDOW_SQL = _BD_CTE + """
SELECT r.run_date, CAST(b3.d + 1 AS DATE) AS window_start, b2.d AS window_end, CAST(b2.d - b3.d AS INTEGER) AS n_days
FROM (SELECT DISTINCT run_date FROM run_log) r
JOIN back b2 ON b2.run_date = r.run_date AND b2.n = 2
JOIN back b3 ON b3.run_date = r.run_date AND b3.n = 3
WHERE isodow(r.run_date) <= 5 AND r.run_date NOT IN (SELECT holiday_date FROM h)"""


def run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run request: whether it runs, why not, and the settled range it judges."""
    runs = tables.run_log(spark, data_dir)
    calendar = _run_calendar(spark, data_dir, runs)
    tagged = calendar.tag(runs, "run_date")
    ends = calendar.days_back(tagged, "run_date", F.col("lag_days"), "settled_end")
    starts = calendar.days_back(ends, "run_date", F.col("lag_days") + 1, "before_new")
    return starts.select(
        "run_id", "run_date", F.col("is_business_day").alias("runs"), day_reason().alias("reason"),
        F.col("history_start").alias("period_start"), "settled_end",
        F.date_add("before_new", 1).alias("new_from"),
    )


RUN_SCHEDULE_SQL = _BD_CTE + """
SELECT l.run_id, l.run_date,
       NOT (isodow(l.run_date) >= 6 OR l.run_date IN (SELECT holiday_date FROM h)) AS runs,
       CASE WHEN isodow(l.run_date) >= 6 THEN 'weekend' WHEN l.run_date IN (SELECT holiday_date FROM h) THEN 'holiday' END AS reason,
       l.history_start AS period_start, e.d AS settled_end, CAST(s.d + 1 AS DATE) AS new_from
FROM run_log l
JOIN back e ON e.run_date = l.run_date AND e.n = l.lag_days
JOIN back s ON s.run_date = l.run_date AND s.n = l.lag_days + 1"""


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text labels a run uses for its dates: ISO day, request bounds and folder names."""
    days = tables.run_log(spark, data_dir).select("run_date").distinct()
    iso = iso_day("run_date")
    return days.select(
        "run_date", iso.alias("iso"), F.concat(iso, F.lit("T00:00:00")).alias("start_bound"),
        F.concat(iso, F.lit("T23:59:59")).alias("end_bound"),
        F.date_format("run_date", "yyyy").alias("year_label"),
        month_label("run_date").alias("month_label"),
        F.date_format("run_date", "dd").alias("day_label"),
    )


DATE_LABELS_SQL = """
SELECT DISTINCT run_date, strftime(run_date, '%Y-%m-%d') AS iso, strftime(run_date, '%Y-%m-%d') || 'T00:00:00' AS start_bound,
       strftime(run_date, '%Y-%m-%d') || 'T23:59:59' AS end_bound, strftime(run_date, '%Y') AS year_label,
       strftime(run_date, '%m') || '_' || strftime(run_date, '%B') AS month_label, strftime(run_date, '%d') AS day_label
FROM run_log"""


def settled_rows(spark: SparkSession, data_dir: str, run_date=common.RUN_DATE,
                 history_start=common.HISTORY_START, lag_days: int = common.LAG_DAYS) -> DataFrame:
    """Source rows of the settled history window, all 12 columns unchanged.

    The window's bounds are literals, so the filter reaches the Parquet scan.
    """
    bounds = common.run_bounds(spark, data_dir, run_date=run_date, history_start=history_start, lag_days=lag_days)
    return tables.trust_reports(spark, data_dir).where(
        common.day_range_filter("cut_date", bounds.history_start, bounds.settled_end)
    )


SETTLED_ROWS_SQL = """
SELECT * FROM trust_reports WHERE cut_date >= TIMESTAMP '2016-01-01 00:00:00' AND cut_date < TIMESTAMP '2026-12-01 00:00:00'"""
