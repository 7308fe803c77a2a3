"""Reconciliation jobs: counts per key, statuses, and the rows behind each disagreement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.jobs import common
from reconspark.jobs.oracle_sql import (
    BOTH_CTE,
    PUBLISHED_DETAIL_COLUMNS,
    RECON_CTE,
    SOURCE_DETAIL_COLUMNS,
)
from reconspark.operators import reconcile as rc
from reconspark.operators.conform import (
    KEY,
    PUBLISHED_TYPED_COLUMNS,
    SOURCE_TYPED_COLUMNS,
    published_keys,
    reject_reason,
    rejected_counts,
    source_keys,
)
from reconspark.session import work_path
from reconspark.sinks.delimited import read_delimited, write_delimited
from reconspark.sources import tables

SOURCE_DETAIL = SOURCE_TYPED_COLUMNS + ("date_serial",)
PUBLISHED_DETAIL = PUBLISHED_TYPED_COLUMNS + ("date_serial",)


def _key_sides(spark: SparkSession, data_dir: str):
    src = source_keys(tables.trust_reports(spark, data_dir))
    pub = published_keys(common.records(spark, data_dir))
    return src, pub


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    src, pub = _key_sides(spark, data_dir)
    return rc.reconcile_counts(src, pub)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per (cut-off day, business) on both sides, difference and status."""
    return reconciliation(spark, data_dir)


RECONCILE_COUNTS_SQL = RECON_CTE + "\nSELECT * FROM recon"


def rows_missing_in_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept source row whose key has no published row."""
    return rc.rows_missing_in_published(
        common.source(spark, data_dir), reconciliation(spark, data_dir), SOURCE_DETAIL
    )


ROWS_MISSING_IN_PUBLISHED_SQL = RECON_CTE + f"""
SELECT {SOURCE_DETAIL_COLUMNS}, 'missing_in_published' AS status
FROM src_kept s WHERE NOT EXISTS (
    SELECT 1 FROM pub_kept p WHERE p.cut_date = s.cut_date AND p.business_id = s.business_id)"""


def rows_missing_in_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept published row whose key has no source row."""
    return rc.counted_rows(common.published(spark, data_dir), source_keys(tables.trust_reports(spark, data_dir)),
                           rc.MISSING_IN_SOURCE, PUBLISHED_DETAIL)


ROWS_MISSING_IN_SOURCE_SQL = RECON_CTE + f"""
SELECT {PUBLISHED_DETAIL_COLUMNS}, 'missing_in_source' AS status
FROM pub_kept p WHERE NOT EXISTS (
    SELECT 1 FROM src_kept s WHERE p.cut_date = s.cut_date AND p.business_id = s.business_id)"""


def mismatch_rows_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """All kept source rows of keys on both sides with unequal counts."""
    return rc.mismatch_rows(common.source(spark, data_dir), reconciliation(spark, data_dir), SOURCE_DETAIL)


MISMATCH_ROWS_SOURCE_SQL = RECON_CTE + f"""
SELECT {SOURCE_DETAIL_COLUMNS}, 'count_mismatch' AS status
FROM src_kept s JOIN recon r ON r.cut_date = s.cut_date AND r.business_id = s.business_id
WHERE r.status = 'count_mismatch'"""


def mismatch_rows_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """All kept published rows of keys on both sides with unequal counts."""
    return rc.counted_rows(common.published(spark, data_dir), source_keys(tables.trust_reports(spark, data_dir)),
                           rc.COUNT_MISMATCH, PUBLISHED_DETAIL)


MISMATCH_ROWS_PUBLISHED_SQL = RECON_CTE + f"""
SELECT {PUBLISHED_DETAIL_COLUMNS}, 'count_mismatch' AS status
FROM pub_kept p JOIN recon r ON r.cut_date = p.cut_date AND r.business_id = p.business_id
WHERE r.status = 'count_mismatch'"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses that occur, with their keys and rows per side."""
    return rc.status_counts(reconciliation(spark, data_dir))


STATUS_COUNTS_SQL = RECON_CTE + """
SELECT status, count(*) AS n_keys, CAST(sum(n_source) AS BIGINT) AS n_source_rows,
       CAST(sum(n_published) AS BIGINT) AS n_published_rows
FROM recon GROUP BY status"""


def mismatch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with at least one count-mismatched key, with the rows of those keys."""
    return rc.mismatch_dates(reconciliation(spark, data_dir))


MISMATCH_DATES_SQL = RECON_CTE + """
SELECT cut_date, count(*) AS n_keys, CAST(sum(n_source) AS BIGINT) AS n_source_rows,
       CAST(sum(n_published) AS BIGINT) AS n_published_rows
FROM recon WHERE status = 'count_mismatch' GROUP BY cut_date"""


def keys_by_status(spark: SparkSession, data_dir: str, status: str = rc.COUNT_MISMATCH) -> DataFrame:
    """The reconciled keys of one status (count_mismatch unless told otherwise)."""
    return rc.keys_with_status(reconciliation(spark, data_dir), status).select(
        *KEY, "n_source", "n_published", "difference"
    )


KEYS_BY_STATUS_SQL = RECON_CTE + """
SELECT cut_date, business_id, n_source, n_published, difference FROM recon
WHERE status = 'count_mismatch'"""


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per side (rejected included) and rows in each finding."""
    src, pub = _key_sides(spark, data_dir)
    return rc.load_counts(src, pub, rc.reconcile_counts(src, pub))


LOAD_COUNTS_SQL = RECON_CTE + """
SELECT 'loaded_source' AS label, CAST(count(*) AS BIGINT) AS n_rows FROM src
UNION ALL SELECT 'loaded_published', count(*) FROM pub
UNION ALL SELECT 'missing_in_published', CAST(coalesce(sum(n_source) FILTER (WHERE status = 'missing_in_published'), 0) AS BIGINT) FROM recon
UNION ALL SELECT 'missing_in_source', CAST(coalesce(sum(n_published) FILTER (WHERE status = 'missing_in_source'), 0) AS BIGINT) FROM recon
UNION ALL SELECT 'mismatch_rows_source', CAST(coalesce(sum(n_source) FILTER (WHERE status = 'count_mismatch'), 0) AS BIGINT) FROM recon
UNION ALL SELECT 'mismatch_rows_published', CAST(coalesce(sum(n_published) FILTER (WHERE status = 'count_mismatch'), 0) AS BIGINT) FROM recon"""


def daily_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: keys and the keys of each status."""
    return rc.daily_status_trend(reconciliation(spark, data_dir))


DAILY_STATUS_TREND_SQL = RECON_CTE + """
SELECT cut_date, count(*) AS n_keys,
       count(*) FILTER (WHERE status = 'match') AS n_match,
       count(*) FILTER (WHERE status = 'count_mismatch') AS n_count_mismatch,
       count(*) FILTER (WHERE status = 'missing_in_published') AS n_missing_in_published,
       count(*) FILTER (WHERE status = 'missing_in_source') AS n_missing_in_source
FROM recon GROUP BY cut_date"""


def entity_discrepancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and reporting company: keys, keys not matching and summed |difference|."""
    return rc.entity_discrepancy_rollup(common.source(spark, data_dir), common.published(spark, data_dir))


ENTITY_DISCREPANCY_ROLLUP_SQL = RECON_CTE + """,
ent AS (
    SELECT cut_date, business_id, min((entity_type, entity_code)) AS e FROM (
        SELECT cut_date, business_id, entity_type, entity_code FROM src_kept
        UNION ALL SELECT cut_date, business_id, entity_type, entity_code FROM pub_kept)
    WHERE entity_type IS NOT NULL AND entity_code IS NOT NULL GROUP BY ALL
)
SELECT CAST(date_trunc('month', r.cut_date) AS DATE) AS month,
       e.e[1] AS entity_type, e.e[2] AS entity_code,
       count(*) AS n_keys, count(*) FILTER (WHERE r.status <> 'match') AS n_not_match,
       CAST(sum(abs(r.difference)) AS BIGINT) AS rows_difference
FROM recon r LEFT JOIN ent e ON e.cut_date = r.cut_date AND e.business_id = r.business_id
GROUP BY ALL"""


def attribute_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose counts agree but whose rows differ in attributes."""
    return rc.attribute_mismatches(common.source(spark, data_dir), common.published(spark, data_dir))


ATTRIBUTE_MISMATCHES_SQL = RECON_CTE + """,
st AS (SELECT cut_date, business_id, entity_type, entity_code, business_type, business_subtype,
              participation_type, count(*) AS n FROM src_kept GROUP BY ALL),
pt AS (SELECT cut_date, business_id, entity_type, entity_code, business_type, business_subtype,
              participation_type, count(*) AS n FROM pub_kept GROUP BY ALL),
tj AS (
    SELECT coalesce(st.cut_date, pt.cut_date) AS cut_date, coalesce(st.business_id, pt.business_id) AS business_id,
           coalesce(st.n, 0) AS s, coalesce(pt.n, 0) AS p
    FROM st FULL OUTER JOIN pt ON st.cut_date = pt.cut_date AND st.business_id = pt.business_id
        AND st.entity_type IS NOT DISTINCT FROM pt.entity_type
        AND st.entity_code IS NOT DISTINCT FROM pt.entity_code
        AND st.business_type IS NOT DISTINCT FROM pt.business_type
        AND st.business_subtype IS NOT DISTINCT FROM pt.business_subtype
        AND st.participation_type IS NOT DISTINCT FROM pt.participation_type
),
agg AS (
    SELECT cut_date, business_id, sum(greatest(s - p, 0)) AS source_only,
           sum(greatest(p - s, 0)) AS published_only FROM tj GROUP BY ALL
)
SELECT r.cut_date, r.business_id, r.n_source AS n_rows, CAST(a.source_only AS BIGINT) AS source_only,
       CAST(a.published_only AS BIGINT) AS published_only
FROM recon r JOIN agg a ON a.cut_date = r.cut_date AND a.business_id = r.business_id
WHERE r.status = 'match' AND a.source_only > 0"""


def portal_corrections(spark: SparkSession, data_dir: str, run_date=common.RUN_DATE, history_start=common.HISTORY_START,
                       lag_days: int = common.LAG_DAYS, output_path: str | None = None) -> DataFrame:
    """The correction file that turns the published rows of the settled history into the source's.

    It is written as pipe-delimited text with a header to ``output_path``, by
    default a new folder in the shared work folder, and returned from there.
    """
    bounds = common.run_bounds(spark, data_dir, run_date=run_date, history_start=history_start, lag_days=lag_days)
    settled = F.col("cut_date").between(F.lit(bounds.history_start), F.lit(bounds.settled_end))
    rows = rc.corrections(common.source(spark, data_dir).where(settled), common.published(spark, data_dir).where(settled))
    path = write_delimited(rows, output_path or work_path(spark, "portal-corrections"))
    return read_delimited(spark, path, rows.schema)


PORTAL_CORRECTIONS_SQL = BOTH_CTE + """,
both_sides AS (
    SELECT cut_date, business_id, entity_type, entity_code, business_type, business_subtype, participation_type, 1 AS n FROM src_kept
    UNION ALL
    SELECT cut_date, business_id, entity_type, entity_code, business_type, business_subtype, participation_type, -1 FROM pub_kept
)
SELECT CASE WHEN sum(n) > 0 THEN 'add' ELSE 'remove' END AS action, * EXCLUDE (n), CAST(abs(sum(n)) AS BIGINT) AS n_copies
FROM both_sides WHERE cut_date BETWEEN DATE '2016-01-01' AND DATE '2026-11-30'
GROUP BY ALL HAVING sum(n) <> 0"""


def reject_null_keys(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows of either side whose key cannot be formed, counted by side and reason.

    The rejected rows are written to ``quarantine_path``, by default a new
    folder in the shared work folder, with their original values, one folder
    per side.
    """
    quarantine_path = quarantine_path or work_path(spark, "quarantine")
    raw_src = tables.trust_reports(spark, data_dir)
    src = raw_src.select("*", F.to_date("cut_date").alias("__day"),
                         F.when(F.col("business_id").between(0, 4294967295), F.col("business_id")).alias("__id"))
    recs = common.records(spark, data_dir)
    pub_keys = published_keys(recs, extra=recs.columns)
    (src.withColumnRenamed("cut_date", "raw_cut_date").withColumnRenamed("business_id", "raw_business_id")
     .withColumnRenamed("__day", "cut_date").withColumnRenamed("__id", "business_id")
     .where(F.col("cut_date").isNull() | F.col("business_id").isNull())
     .withColumn("reason", reject_reason())
     .drop("cut_date", "business_id")
     .withColumnRenamed("raw_cut_date", "cut_date").withColumnRenamed("raw_business_id", "business_id")
     .write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/source"))
    (pub_keys.where(F.col("cut_date").isNull() | F.col("business_id").isNull())
     .withColumn("reason", reject_reason()).drop("cut_date", "business_id")
     .write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/published"))
    return rejected_counts(source_keys(raw_src), published_keys(recs))


# Columns of a returned row, and the portal's own names for those that it has.
RETURNED_COLUMNS = (
    "resource_id", "cut_date", "entity_type", "entity_code", "entity_name", "business_type", "business_type_name",
    "business_subtype", "state", "closed", "valid_until", "business_id", "participation_type", "loaded_at",
)
PORTAL_NAMES = {
    "resource_id": "resource_id", "cut_date": "cutoff_date", "entity_type": "entity_kind", "entity_code": "entity_code",
    "entity_name": "entity_name", "business_type": "business_kind", "business_subtype": "business_subkind",
    "business_id": "business_code", "participation_type": "participation_kind",
}


def reject_quarantine_rows(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every row whose key cannot be formed, as its owner delivered it, with side and reason.

    All values are text as before typing.  The rows are written to
    ``quarantine_path`` (by default a new folder in the shared work folder),
    one partition per side, and returned from there.
    """
    def original(keys: DataFrame, side: str, names: dict[str, str]) -> DataFrame:
        def value(column: str):
            kind = "timestamp_ntz" if column == "loaded_at" else "string"
            return (F.col(f"raw.{names[column]}") if column in names else F.lit(None)).cast(kind).alias(column)

        return keys.withColumn("reason", reject_reason()).where("reason is not null").select(
            F.lit(side).alias("side"), "reason", *(value(c) for c in RETURNED_COLUMNS))

    reports = tables.trust_reports(spark, data_dir)
    records = common.records(spark, data_dir)
    rows = original(source_keys(reports.withColumn("raw", F.struct("*")), extra=("raw",)), "source",
                    {c: c for c in reports.columns}).unionByName(
        original(published_keys(records.withColumn("raw", F.struct("*")), extra=("raw",)), "published", PORTAL_NAMES))
    path = quarantine_path or work_path(spark, "returned-rows")
    rows.write.mode("overwrite").partitionBy("side").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


REJECT_NULL_KEYS_SQL = BOTH_CTE + """
SELECT 'source' AS side, CASE WHEN cut_date IS NULL THEN 'null_cut_date' ELSE 'null_business_id' END AS reason,
       count(*) AS n_rows
FROM src WHERE cut_date IS NULL OR business_id IS NULL GROUP BY ALL
UNION ALL
SELECT 'published', CASE WHEN cut_date IS NULL THEN 'null_cut_date' ELSE 'null_business_id' END, count(*)
FROM pub WHERE cut_date IS NULL OR business_id IS NULL GROUP BY ALL"""


def incremental_reconcile(spark: SparkSession, data_dir: str, run_date=common.RUN_DATE,
                          lag_days: int = common.LAG_DAYS) -> DataFrame:
    """Reconcile only the days newly settled by one run.

    The window is computed on the driver from the calendar and bound as
    literals, so the source scan reads only that window's row groups.
    """
    bounds = common.run_bounds(spark, data_dir, run_date=run_date, lag_days=lag_days)
    lo, hi = bounds.new_from, bounds.settled_end
    raw = tables.trust_reports(spark, data_dir).where(common.day_range_filter("cut_date", lo, hi))
    src = source_keys(raw)
    pub = published_keys(common.records(spark, data_dir)).where(
        F.col("cut_date").between(F.lit(lo), F.lit(hi))
    )
    return rc.reconcile_counts(src, pub)


INCREMENTAL_RECONCILE_SQL = RECON_CTE + """
SELECT * FROM recon WHERE cut_date BETWEEN DATE '2026-11-28' AND DATE '2026-11-30'"""


def finding_changes(spark: SparkSession, data_dir: str, before_run=dt.date(2026, 12, 1),
                    after_run=dt.date(2026, 12, 2), history_start=common.HISTORY_START,
                    lag_days: int = common.LAG_DAYS) -> DataFrame:
    """Flagged keys of two consecutive runs: new, resolved, changed or the same.

    Each run sees the source as the database held it then (rows loaded before
    its run date) and judges its own settled range.  Both runs' counts come
    out of one aggregate over the tagged sides.
    """
    b = common.run_bounds(spark, data_dir, run_date=before_run, history_start=history_start, lag_days=lag_days)
    a = common.run_bounds(spark, data_dir, run_date=after_run, history_start=history_start, lag_days=lag_days)
    raw = tables.trust_reports(spark, data_dir)
    src = source_keys(raw, extra=("loaded_at",))
    pub = published_keys(common.records(spark, data_dir)).withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    tagged = rc.tagged_keys(src, pub, carry=("loaded_at",))

    def in_run(bounds):
        day_ok = F.col("cut_date").between(F.lit(bounds.history_start), F.lit(bounds.settled_end))
        seen = F.col("loaded_at") < F.lit(f"{bounds.run_date.isoformat()} 00:00:00").cast("timestamp_ntz")
        return day_ok, seen

    bd, bs = in_run(b)
    ad, as_ = in_run(a)
    counts = tagged.groupBy(*KEY).agg(
        F.count_if(bd & F.col("is_source") & bs).alias("s_before"),
        F.count_if(bd & ~F.col("is_source")).alias("p_before"),
        F.count_if(ad & F.col("is_source") & as_).alias("s_after"),
        F.count_if(ad & ~F.col("is_source")).alias("p_after"),
    )

    def status(s, p):
        return F.when((F.col(s) + F.col(p)) > 0, rc.classify_status(s, p))

    with_status = counts.select(
        *KEY, status("s_before", "p_before").alias("status_before"),
        status("s_after", "p_after").alias("status_after"),
    )
    flagged_before = F.coalesce(F.col("status_before") != rc.MATCH, F.lit(False))
    flagged_after = F.coalesce(F.col("status_after") != rc.MATCH, F.lit(False))
    change = (
        F.when(~flagged_before, F.lit("new"))
        .when(~flagged_after, F.lit("resolved"))
        .when(F.col("status_before") != F.col("status_after"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return with_status.where(flagged_before | flagged_after).select(*KEY, "status_before", "status_after",
                                                                     change.alias("change"))


FINDING_CHANGES_SQL = "WITH " + BOTH_CTE[len("WITH "):] + """,
runs AS (SELECT * FROM (VALUES (1, DATE '2026-11-27', TIMESTAMP '2026-12-01 00:00:00'),
                               (2, DATE '2026-11-30', TIMESTAMP '2026-12-02 00:00:00')) t(run, settled_end, seen_before)),
sc AS (SELECT r.run, s.cut_date, s.business_id, count(*) AS n FROM src_kept s, runs r
       WHERE s.cut_date BETWEEN DATE '2016-01-01' AND r.settled_end AND s.loaded_at < r.seen_before GROUP BY ALL),
pc AS (SELECT r.run, p.cut_date, p.business_id, count(*) AS n FROM pub_kept p, runs r
       WHERE p.cut_date BETWEEN DATE '2016-01-01' AND r.settled_end GROUP BY ALL),
st AS (
    SELECT coalesce(sc.run, pc.run) AS run, coalesce(sc.cut_date, pc.cut_date) AS cut_date,
           coalesce(sc.business_id, pc.business_id) AS business_id,
           CASE WHEN coalesce(pc.n, 0) = 0 THEN 'missing_in_published'
                WHEN coalesce(sc.n, 0) = 0 THEN 'missing_in_source'
                WHEN sc.n = pc.n THEN 'match' ELSE 'count_mismatch' END AS status
    FROM sc FULL OUTER JOIN pc ON sc.run = pc.run AND sc.cut_date = pc.cut_date AND sc.business_id = pc.business_id
),
b AS (SELECT * FROM st WHERE run = 1), a AS (SELECT * FROM st WHERE run = 2),
j AS (
    SELECT coalesce(b.cut_date, a.cut_date) AS cut_date, coalesce(b.business_id, a.business_id) AS business_id,
           b.status AS status_before, a.status AS status_after
    FROM b FULL OUTER JOIN a ON b.cut_date = a.cut_date AND b.business_id = a.business_id
)
SELECT cut_date, business_id, status_before, status_after,
       CASE WHEN coalesce(status_before, 'match') = 'match' THEN 'new'
            WHEN coalesce(status_after, 'match') = 'match' THEN 'resolved'
            WHEN status_before <> status_after THEN 'changed' ELSE 'same' END AS change
FROM j WHERE coalesce(status_before, 'match') <> 'match' OR coalesce(status_after, 'match') <> 'match'"""
