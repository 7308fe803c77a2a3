"""Jobs that follow findings over all runs of the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconspark.jobs import common
from reconspark.jobs.oracle_sql import BOTH_CTE
from reconspark.operators import run_series
from reconspark.operators.conform import published_keys, source_keys
from reconspark.plans.validation import Run
from reconspark.sources import tables


def latest_runs(spark: SparkSession, data_dir: str) -> list[Run]:
    """The latest request of every business day in the run log; one row per calendar day at most."""
    latest = Window.partitionBy("run_date").orderBy(F.desc("requested_at"), F.desc("run_id"))
    requests = (tables.run_log(spark, data_dir).withColumn("newer", F.row_number().over(latest)).where("newer = 1")
                .select("run_id", "run_date", "history_start", "gap_since", "lag_days").collect())
    if not requests:
        return []
    cal = common.calendar_around(spark, data_dir, *(r["run_date"] for r in requests),
                                 margin_days=60 + 3 * max(r["lag_days"] for r in requests))
    return [Run(int(r["run_id"]), r["run_date"], r["history_start"],
                cal.nth_business_day_before(r["run_date"], int(r["lag_days"])), r["gap_since"])
            for r in requests if cal.is_business_day(r["run_date"])]


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (source_keys(tables.trust_reports(spark, data_dir), extra=("loaded_at",)),
            published_keys(common.records(spark, data_dir)))


def finding_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every finding in every run, with the source as the database held it then."""
    return run_series.finding_trend(*_sides(spark, data_dir), latest_runs(spark, data_dir))


def open_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreements of the latest run and how long each has been open."""
    return run_series.open_disagreements(*_sides(spark, data_dir), latest_runs(spark, data_dir))


# Every key in every run, without the use that the jobs make of what stays the same between runs.
EVERY_RUN_CTE = BOTH_CTE.replace("src AS (\n    SELECT", "src AS (\n    SELECT CAST(loaded_at AS DATE) AS loaded_day,", 1) + """,
open_days AS (SELECT CAST(d AS DATE) AS d, row_number() OVER (ORDER BY d) AS no FROM unnest(generate_series(DATE '2023-11-01', DATE '2026-12-31', INTERVAL 1 DAY)) t(d)
              WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM holidays)),
runs AS (
    SELECT row_number() OVER (ORDER BY run_date) AS run, run_date, history_start, gap_since,
           (SELECT o.d FROM open_days o WHERE o.no = t.no - l.lag_days) AS settled_end
    FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY requested_at DESC, run_id DESC) = 1) l
    JOIN open_days t ON t.d = l.run_date
),
sl AS (SELECT cut_date, business_id, loaded_day, count(*) AS n FROM src_kept GROUP BY ALL),
pk AS (SELECT cut_date, business_id, count(*) AS n FROM pub_kept GROUP BY ALL),
sr AS (SELECT run, cut_date, business_id, sum(n) AS s FROM sl JOIN runs ON loaded_day < run_date
       AND cut_date BETWEEN history_start AND settled_end GROUP BY ALL),
pr AS (SELECT run, cut_date, business_id, n AS p FROM pk JOIN runs ON cut_date BETWEEN history_start AND settled_end),
judged AS (SELECT run, cut_date, business_id, coalesce(s, 0) AS s, coalesce(p, 0) AS p
           FROM sr FULL JOIN pr USING (run, cut_date, business_id))"""

OPEN_DISAGREEMENTS_SQL = EVERY_RUN_CTE + """,
last_run AS (SELECT max(run) AS n FROM runs),
flagged AS (SELECT run, cut_date, business_id, s, p, run - row_number() OVER (PARTITION BY cut_date, business_id ORDER BY run) AS streak
            FROM judged WHERE s <> p),
streaks AS (SELECT cut_date, business_id, min(run) AS since, max(run) AS until, count(*) AS n_runs,
                   arg_max(s, run) AS s, arg_max(p, run) AS p FROM flagged GROUP BY cut_date, business_id, streak)
SELECT cut_date, business_id,
       CASE WHEN p = 0 THEN 'missing_in_published' WHEN s = 0 THEN 'missing_in_source' ELSE 'count_mismatch' END AS status,
       CAST(s - p AS BIGINT) AS difference, r.run_date AS open_since, CAST(n_runs AS INTEGER) AS n_runs
FROM streaks JOIN runs r ON r.run = since WHERE until = (SELECT n FROM last_run)"""

FINDING_HISTORY_TREND_SQL = EVERY_RUN_CTE + """,
spans AS (SELECT run, business_id, gap_since, min(cut_date) AS lo, max(cut_date) AS hi, count(*) AS n,
                 count(*) FILTER (WHERE cut_date >= gap_since) AS n_since
          FROM sr JOIN runs USING (run) GROUP BY ALL),
gaps AS (SELECT run, sum(hi - lo + 1 - n) AS total, sum(greatest(hi - greatest(lo, gap_since) + 1, 0) - n_since) AS since
         FROM spans GROUP BY run),
keys AS (SELECT run, sum(s) FILTER (WHERE p = 0) AS mp, sum(p) FILTER (WHERE s = 0) AS ms,
                sum(s) FILTER (WHERE s > 0 AND p > 0 AND s <> p) AS xs, sum(p) FILTER (WHERE s > 0 AND p > 0 AND s <> p) AS xp
         FROM judged GROUP BY run),
figures AS (
    SELECT run, run_date, unnest(['missing_in_published', 'missing_in_source', 'mismatch_rows_source',
                                  'mismatch_rows_published', 'gaps_total', 'gaps_since']) AS finding,
           CAST(coalesce(unnest([mp, ms, xs, xp, total, since]), 0) AS BIGINT) AS n_rows
    FROM runs LEFT JOIN keys USING (run) LEFT JOIN gaps USING (run)
)
SELECT run_date, finding, n_rows, n_rows - lag(n_rows) OVER (PARTITION BY finding ORDER BY run) AS change FROM figures"""
