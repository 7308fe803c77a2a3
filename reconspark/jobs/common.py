"""Shared loading steps of the jobs: typed and keyed sides, calendars, run bounds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.operators.calendar import BusinessCalendar
from reconspark.operators.conform import conform_published, conform_source
from reconspark.sources import tables
from reconspark.sources.portal import published_records

# Defaults of one daily run.
RUN_DATE = dt.date(2026, 12, 2)
HISTORY_START = dt.date(2016, 1, 1)
GAP_SINCE = dt.date(2022, 1, 1)
LAG_DAYS = 2


def source(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Typed source rows of the extract."""
    return conform_source(tables.trust_reports(spark, data_dir), extra=extra)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal records, each successful page once."""
    return published_records(tables.portal_pages(spark, data_dir))


def published(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Typed published rows of the portal."""
    return conform_published(records(spark, data_dir), extra=extra)


def holiday_bounds(spark: SparkSession, data_dir: str):
    row = tables.holidays(spark, data_dir).agg(
        F.min("holiday_date").alias("lo"), F.max("holiday_date").alias("hi")
    ).first()
    return row["lo"], row["hi"]


def calendar(spark: SparkSession, data_dir: str, start, end) -> BusinessCalendar:
    return BusinessCalendar(spark, tables.holidays(spark, data_dir), start, end)


def calendar_around(spark: SparkSession, data_dir: str, *days, margin_days: int = 60) -> BusinessCalendar:
    """A calendar covering the given days with a margin for counting business days back and ahead."""
    days = [d for d in days if d is not None]
    lo = min(days) - dt.timedelta(days=margin_days)
    hi = max(days) + dt.timedelta(days=margin_days)
    return calendar(spark, data_dir, lo, hi)


@dataclass(frozen=True)
class RunBounds:
    """The settled range a run judges."""

    run_date: dt.date
    history_start: dt.date
    settled_end: dt.date
    new_from: dt.date


def run_bounds(spark: SparkSession, data_dir: str, run_date=RUN_DATE, history_start=HISTORY_START,
               lag_days: int = LAG_DAYS) -> RunBounds:
    """Settled end (lag-th business day before the run) and first newly settled day."""
    run_date = dt.date.fromisoformat(str(run_date)) if not isinstance(run_date, dt.date) else run_date
    history_start = (dt.date.fromisoformat(str(history_start))
                     if not isinstance(history_start, dt.date) else history_start)
    cal = calendar_around(spark, data_dir, run_date, margin_days=40 + 3 * lag_days)
    settled_end = cal.nth_business_day_before(run_date, lag_days)
    before = cal.nth_business_day_before(run_date, lag_days + 1)
    return RunBounds(run_date, history_start, settled_end, before + dt.timedelta(days=1))


def day_range_filter(column: str, start, end) -> F.Column:
    """start 00:00 <= column < end + 1 day, with literal bounds so Parquet scans prune."""
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return (F.col(column) >= lo) & (F.col(column) < hi)
