"""Status jobs: how the declared state of businesses changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconspark.functions.parsing import uint16, uint32
from reconspark.sources import tables


def business_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business, the reports in which its state or closed flag differs from the last one declared.

    Of several rows for one report day the value loaded last counts, so
    corrections win and repeats change nothing.  A missing value is no change.
    """
    flags = ("state", "closed")
    rows = tables.read_table(spark, data_dir, "business_status").select(
        uint32("business_id").alias("business_id"), "report_date", "loaded_at", *(uint16(c).alias(c) for c in flags)
    ).where("business_id is not null and report_date is not null")
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("loaded_at", c)))[c].alias(c)
    reports = rows.groupBy("business_id", "report_date").agg(*map(newest, flags))
    earlier = Window.partitionBy("business_id").orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    return (
        reports.withColumns({f"previous_{c}": F.last(c, ignorenulls=True).over(earlier) for c in flags})
        .where("state <> previous_state or closed <> previous_closed")
        .select(F.col("business_id").cast("bigint"), "report_date", *(F.col(c).cast("int") for f in flags for c in (f"previous_{f}", f)))
    )


BUSINESS_STATUS_CHANGES_SQL = """
WITH kept AS (
    SELECT business_id, CAST(report_date AS DATE) AS report_date, loaded_at,
           CASE WHEN state BETWEEN 0 AND 65535 THEN state END AS state,
           CASE WHEN closed BETWEEN 0 AND 65535 THEN closed END AS closed
    FROM business_status WHERE report_date IS NOT NULL AND business_id BETWEEN 0 AND 4294967295
), reports AS (
    SELECT business_id, report_date,
           first(state ORDER BY loaded_at DESC, state DESC) FILTER (state IS NOT NULL) AS state,
           first(closed ORDER BY loaded_at DESC, closed DESC) FILTER (closed IS NOT NULL) AS closed
    FROM kept GROUP BY ALL
), compared AS (
    SELECT r.*,
           (SELECT arg_max(e.state, e.report_date) FROM reports e WHERE e.business_id = r.business_id
            AND e.report_date < r.report_date AND e.state IS NOT NULL) AS previous_state,
           (SELECT arg_max(e.closed, e.report_date) FROM reports e WHERE e.business_id = r.business_id
            AND e.report_date < r.report_date AND e.closed IS NOT NULL) AS previous_closed
    FROM reports r
)
SELECT business_id, report_date, previous_state, state, previous_closed, closed FROM compared
WHERE state <> previous_state OR closed <> previous_closed"""
