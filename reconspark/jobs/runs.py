"""Run jobs: the whole daily validation, its finding files and the findings history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.functions.dates import MONTH_NAMES
from reconspark.jobs import common
from reconspark.jobs.oracle_sql import BOTH_CTE
from reconspark.jobs.reconciliation import PUBLISHED_DETAIL, SOURCE_DETAIL
from reconspark.operators import paging
from reconspark.operators.conform import conform_published, conform_source, rejected_rows
from reconspark.plans import validation as v
from reconspark.session import work_path
from reconspark.sinks.delimited import path_exists, write_delimited
from reconspark.sinks.history import FindingsHistory
from reconspark.sources import tables

REPORT_FORMAT = "F-523"


def _run(spark, data_dir, run_date, history_start, gap_since, lag_days, run_id=0):
    bounds = common.run_bounds(spark, data_dir, run_date=run_date, history_start=history_start, lag_days=lag_days)
    gap_since = gap_since if isinstance(gap_since, dt.date) else dt.date.fromisoformat(str(gap_since))
    return v.Run(run_id, bounds.run_date, bounds.history_start, bounds.settled_end, gap_since)


def _is_business_day(spark, data_dir, day) -> bool:
    return common.calendar_around(spark, data_dir, day, margin_days=7).is_business_day(day)


def _staged_sides(spark, data_dir, folder):
    """Both typed sides, staged once as Parquet, and how many rows of each were rejected.

    Every finding reads the staged copies: the portal's JSON is parsed once,
    and the run's lineage is cut at a shared, durable table.  Key values are
    kept as delivered too, for the owners of rejected rows.
    """
    # A page that could not be read fails the run before anything is written.
    paging.require_all_read(tables.portal_pages(spark, data_dir))
    reports = tables.trust_reports(spark, data_dir).withColumns(
        {"raw_cut_date": F.col("cut_date"), "raw_business_id": F.col("business_id")})
    records = common.records(spark, data_dir).withColumns(
        {"raw_cut_date": F.col("cutoff_date"), "raw_business_id": F.col("business_code")})
    raw = ("raw_cut_date", "raw_business_id")
    src, in_source = v.stage_side(conform_source(reports, extra=raw), "source", folder)
    pub, in_published = v.stage_side(conform_published(records, extra=raw), "published", folder)
    return src, pub, in_source | in_published


def _judge_into_files(src, pub, run, folder) -> dict[str, int]:
    """Judge a run and write its findings as delimited text; an earlier attempt's are replaced, emptied ones too."""

    def write(name, table):
        named = table.withColumn("finding", F.concat("finding", F.lit(f"_{run.run_date.isoformat()}")))
        write_delimited(named, f"{folder}/findings/{name}", partition_by=("finding",))

    return v.judge(src, pub, run, SOURCE_DETAIL, PUBLISHED_DETAIL, folder, write)


def finding_path(folder: str, run: v.Run, finding: str) -> str:
    """Folder with the text files of one finding; it exists only when the finding has rows."""
    table = {"missing_in_published": "source", "mismatch_rows_source": "source", "gaps_since": "gaps"}.get(finding, "published")
    return f"{folder}/findings/{table}/finding={finding}_{run.run_date.isoformat()}"


def validate_sources(spark: SparkSession, data_dir: str, run_date=common.RUN_DATE,
                     history_start=common.HISTORY_START, gap_since=common.GAP_SINCE,
                     lag_days: int = common.LAG_DAYS, output_root: str | None = None) -> DataFrame:
    """The whole daily run; returns its summary, one row per finding.

    Skips (empty summary) when the run date is a weekend or holiday.  Writes,
    below ``output_root`` (a fresh folder under the shared checkpoint folder
    by default): rejected rows per side with their key values as delivered,
    each non-empty finding as pipe-delimited text, and the summary.  A rerun of
    the same day replaces that day's summary and findings.
    """
    run_date = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    if not _is_business_day(spark, data_dir, run_date):
        return spark.createDataFrame([], v.SUMMARY_SCHEMA)
    run = _run(spark, data_dir, run_date, history_start, gap_since, lag_days)
    root = output_root or work_path(spark, "validation")
    folder = v.run_folder(root, REPORT_FORMAT, run.run_date, MONTH_NAMES)
    src, pub, rejected = _staged_sides(spark, data_dir, folder)
    rejected_rows(src, "source").write.mode("overwrite").parquet(f"{folder}/rejected/source")
    rejected_rows(pub, "published").write.mode("overwrite").parquet(f"{folder}/rejected/published")
    figures = rejected | _judge_into_files(src, pub, run, folder)
    v.summary(spark, run, figures).write.mode("overwrite").parquet(f"{folder}/summary")
    return spark.read.schema(v.SUMMARY_SCHEMA).parquet(f"{folder}/summary")


VALIDATE_SOURCES_SQL = BOTH_CTE + """,
sk AS (SELECT * FROM src_kept WHERE cut_date BETWEEN DATE '2016-01-01' AND DATE '2026-11-30'),
pk AS (SELECT * FROM pub_kept WHERE cut_date BETWEEN DATE '2016-01-01' AND DATE '2026-11-30'),
sc AS (SELECT cut_date, business_id, count(*) AS n FROM sk GROUP BY ALL),
pc AS (SELECT cut_date, business_id, count(*) AS n FROM pk GROUP BY ALL),
days AS (SELECT DISTINCT business_id, cut_date FROM sk),
spans AS (SELECT business_id, min(cut_date) AS lo, max(cut_date) AS hi FROM days GROUP BY ALL),
spine AS (SELECT business_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM spans),
miss AS (SELECT s.* FROM spine s ANTI JOIN days ON days.business_id = s.business_id AND days.cut_date = s.d),
figs AS (
    SELECT 'rows_source' AS finding, (SELECT count(*) FROM sk) AS n_rows
    UNION ALL SELECT 'rows_published', (SELECT count(*) FROM pk)
    UNION ALL SELECT 'rejected_source', (SELECT count(*) FROM src WHERE cut_date IS NULL OR business_id IS NULL)
    UNION ALL SELECT 'rejected_published', (SELECT count(*) FROM pub WHERE cut_date IS NULL OR business_id IS NULL)
    UNION ALL SELECT 'missing_in_published', (SELECT coalesce(sum(sc.n), 0) FROM sc ANTI JOIN pc USING (cut_date, business_id))
    UNION ALL SELECT 'missing_in_source', (SELECT coalesce(sum(pc.n), 0) FROM pc ANTI JOIN sc USING (cut_date, business_id))
    UNION ALL SELECT 'mismatch_rows_source', (SELECT coalesce(sum(sc.n), 0) FROM sc JOIN pc USING (cut_date, business_id) WHERE sc.n <> pc.n)
    UNION ALL SELECT 'mismatch_rows_published', (SELECT coalesce(sum(pc.n), 0) FROM sc JOIN pc USING (cut_date, business_id) WHERE sc.n <> pc.n)
    UNION ALL SELECT 'gaps_total', (SELECT count(*) FROM miss)
    UNION ALL SELECT 'gaps_since', (SELECT count(*) FROM miss WHERE d >= DATE '2022-01-01')
)
SELECT DATE '2026-12-02' AS run_date, DATE '2016-01-01' AS period_start, DATE '2026-11-30' AS period_end,
       finding, CAST(n_rows AS BIGINT) AS n_rows FROM figs"""


def write_findings(spark: SparkSession, data_dir: str, run_date=common.RUN_DATE,
                   history_start=common.HISTORY_START, gap_since=common.GAP_SINCE,
                   lag_days: int = common.LAG_DAYS, output_root: str | None = None) -> DataFrame:
    """Write the run's five finding tables (non-empty ones only) and report which were written."""
    run = _run(spark, data_dir, run_date, history_start, gap_since, lag_days)
    root = output_root or work_path(spark, "findings")
    folder = v.run_folder(root, REPORT_FORMAT, run.run_date, MONTH_NAMES)
    src, pub, _ = _staged_sides(spark, data_dir, folder)
    figures = _judge_into_files(src, pub, run, folder)
    report = [(name, figures[name], path_exists(spark, finding_path(folder, run, name))) for name in v.FINDINGS]
    return spark.createDataFrame(report, "finding string, n_rows bigint, written boolean")


WRITE_FINDINGS_SQL = "SELECT finding, n_rows, n_rows > 0 AS written FROM (" + VALIDATE_SOURCES_SQL + """)
WHERE finding IN ('missing_in_published', 'missing_in_source', 'mismatch_rows_source', 'mismatch_rows_published',
                  'gaps_since')"""


def _requested_runs(spark, data_dir, first_day, last_day) -> list[v.Run]:
    """Run requests for business days of a range, in the order they were made."""
    log = tables.run_log(spark, data_dir).where(F.col("run_date").between(F.lit(first_day), F.lit(last_day)))
    requests = log.select("run_id", "run_date", "requested_at", "history_start", "gap_since", "lag_days").collect()
    if not requests:
        return []
    cal = common.calendar_around(spark, data_dir, *(r["run_date"] for r in requests), margin_days=60)
    return [
        v.Run(int(r["run_id"]), r["run_date"], r["history_start"],
              cal.nth_business_day_before(r["run_date"], int(r["lag_days"])), r["gap_since"])
        for r in sorted(requests, key=lambda r: (r["requested_at"], r["run_id"])) if cal.is_business_day(r["run_date"])
    ]


def findings_history(spark: SparkSession, data_dir: str, first_day=dt.date(2026, 11, 23),
                     last_day=dt.date(2026, 12, 4), history_root: str | None = None) -> DataFrame:
    """Process the run requests of a date range in request order into one findings history.

    The history keeps each run's figures and the detail rows of its findings
    (see :class:`~reconspark.sinks.history.FindingsHistory`).  A second request
    of a day replaces both.  The inputs are typed, reconciled and searched for
    gaps once for all requests; each then takes the days that it judges.
    """
    history = FindingsHistory(spark, history_root or work_path(spark, "findings-history"))
    runs = _requested_runs(spark, data_dir, first_day, last_day)
    if runs:
        folder = work_path(spark, "history-run")
        src, pub, rejected = _staged_sides(spark, data_dir, folder)
        shared = v.share(src, pub, runs, SOURCE_DETAIL, PUBLISHED_DETAIL, folder)
    for run in runs:
        attempt = history.new_attempt()

        def write(name, table, run=run, attempt=attempt):
            history.write(name, table, REPORT_FORMAT, run.run_date, attempt)

        figures = v.judge_shared(shared, run, write)
        history.commit(REPORT_FORMAT, run.run_date, run.run_id, attempt, rejected | figures)
    return history.figures()
