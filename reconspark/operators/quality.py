"""Data-quality views of the source extract: repeats, name spellings, volume and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconspark.functions.dates import date_serial, month_last_day, serial_key
from reconspark.functions.text import normalize_name
from reconspark.operators.conform import kept


# Different lines that one task holds at once while it looks for repeats.
TASK_LINES = 500_000


def duplicate_report_lines(reports: DataFrame, task_lines: int = TASK_LINES) -> DataFrame:
    """Row values occurring more than once (all columns equal, nulls equal), with copies.

    Most lines occur once, so counting them where they are read would hold whole
    files in memory and combine next to nothing.  They are dealt out first, to
    more tasks the more lines there are.
    """
    cols = reports.columns
    tasks = max(int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-reports.count() // task_lines))
    return (
        reports.repartition(tasks, *cols).groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def name_variants(reports: DataFrame) -> DataFrame:
    """Class names typed several ways, grouped under one normalized spelling.

    Spellings are counted first, so the Python helper only sees each distinct
    raw name once per partition instead of every row.
    """
    spellings = (
        reports.where(F.col("business_type").isNotNull() & F.col("business_type_name").isNotNull())
        .groupBy("business_type", "business_type_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return (
        spellings.withColumn("normalized", normalize_name("business_type_name"))
        .groupBy("business_type", "normalized")
        .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n_rows").cast("bigint").alias("n_rows"))
    )


def rows_per_key(source: DataFrame) -> DataFrame:
    return kept(source).groupBy("cut_date", "business_id").agg(F.count(F.lit(1)).alias("n_rows"))


def date_serial_keys(source: DataFrame) -> DataFrame:
    keys = kept(source).select("cut_date", "business_id").distinct()
    return keys.select(
        "cut_date", "business_id", date_serial("cut_date").alias("date_serial"),
        serial_key("cut_date", "business_id").alias("business_key"),
    )


def business_volume_profile(source: DataFrame) -> DataFrame:
    """Per business and month: lines, days, busiest day and share of the month's lines.

    Daily counts are aggregated first; the month totals come from a window
    over the already-small per-(business, month) table.
    """
    daily = kept(source).groupBy("business_id", "cut_date").agg(F.count(F.lit(1)).alias("n"))
    monthly = daily.groupBy("business_id", F.trunc("cut_date", "month").alias("month")).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("n").cast("bigint").alias("max_lines_per_day"),
    )
    month_total = F.sum("n_rows").over(Window.partitionBy("month"))
    return monthly.withColumn("share", (F.col("n_rows") / month_total).cast("double"))


def month_end_days(reports: DataFrame) -> DataFrame:
    rows = reports.where(F.col("cut_date").isNotNull())
    return rows.groupBy(F.year("cut_date").alias("year"), F.month("cut_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(month_last_day(F.to_date("cut_date"))).cast("int").alias("last_day"),
    ).select("year", "month", "last_day", "n_rows")


def rows_in_date_range(reports: DataFrame, start, end) -> DataFrame:
    """Per day of the inclusive range: rows and distinct businesses (any time of day)."""
    import datetime as dt

    lo = F.lit(f"{start} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{dt.date.fromisoformat(str(end)) + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
    rows = reports.where((F.col("cut_date") >= lo) & (F.col("cut_date") < hi))
    return rows.groupBy(F.to_date("cut_date").alias("cut_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("business_id").alias("n_businesses"),
    )
