"""Business-day calendar and the date arithmetic built on it.

A business day is Monday to Friday and not a listed holiday.  The calendar is
a dimension of one row per day between explicit bounds; ``prior_business_days``
numbers business days from the first bound, so the n-th business day before a
day is found with an equi-join instead of a loop:

    n-th business day before d  =  the business day b with
    prior_business_days(b) = prior_business_days(d) - n

The calendar's size is known before it is built (days between its bounds), so
joins broadcast it only when that count is below :data:`BROADCAST_DAYS` and
fall back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconspark.functions.dates import is_weekend

# Calendars up to this many days (about 2,700 years) are broadcast to joins.
BROADCAST_DAYS = 1_000_000


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


class BusinessCalendar:
    """A calendar dimension between two inclusive bounds."""

    def __init__(self, spark: SparkSession, holidays: DataFrame, start, end):
        self.spark = spark
        self.start = _as_date(start)
        self.end = _as_date(end)
        if self.end < self.start:
            raise ValueError("calendar end precedes its start")
        self.n_days = (self.end - self.start).days + 1
        self.holidays = holidays
        self.df = self._build()

    def _build(self) -> DataFrame:
        days = self.spark.range(1).select(
            F.explode(
                F.sequence(F.lit(self.start), F.lit(self.end))
            ).alias("calendar_day")
        )
        names = (
            self.holidays.where(F.col("holiday_date").isNotNull())
            .groupBy(F.col("holiday_date").alias("calendar_day"))
            .agg(F.min("holiday_name").alias("holiday_name"))
        )
        tagged = days.join(F.broadcast(names) if self.n_days <= BROADCAST_DAYS else names,
                           "calendar_day", "left")
        flags = tagged.select(
            "calendar_day",
            is_weekend("calendar_day").alias("is_weekend"),
            F.col("holiday_name").isNotNull().alias("is_holiday"),
            "holiday_name",
        ).withColumn("is_business_day", ~F.col("is_weekend") & ~F.col("is_holiday"))
        # Single ordered window over a bounded dimension (days between the bounds).
        running = Window.orderBy("calendar_day").rowsBetween(Window.unboundedPreceding, -1)
        return flags.select(
            "calendar_day", "is_weekend", "is_holiday", "is_business_day", "holiday_name",
            F.coalesce(
                F.sum(F.col("is_business_day").cast("int")).over(running), F.lit(0)
            ).cast("int").alias("prior_business_days"),
        )

    def dimension(self) -> DataFrame:
        """The calendar itself, hinted for broadcast when its size allows."""
        return F.broadcast(self.df) if self.n_days <= BROADCAST_DAYS else self.df

    def business_days(self) -> DataFrame:
        """(business_day_number, business_day) for every business day of the calendar."""
        bd = self.df.where("is_business_day").select(
            F.col("prior_business_days").alias("business_day_number"),
            F.col("calendar_day").alias("business_day"),
        )
        return F.broadcast(bd) if self.n_days <= BROADCAST_DAYS else bd

    def covers(self, day) -> bool:
        d = _as_date(day)
        return self.start <= d <= self.end

    def tag(self, df: DataFrame, day_col: str, prefix: str = "") -> DataFrame:
        """Add is_weekend, is_holiday, is_business_day and prior_business_days of ``day_col``."""
        cal = self.dimension().select(
            F.col("calendar_day").alias(f"{prefix}calendar_day"),
            F.col("is_weekend").alias(f"{prefix}is_weekend"),
            F.col("is_holiday").alias(f"{prefix}is_holiday"),
            F.col("is_business_day").alias(f"{prefix}is_business_day"),
            F.col("prior_business_days").alias(f"{prefix}prior_business_days"),
        )
        return df.join(cal, F.col(day_col) == F.col(f"{prefix}calendar_day"), "left").drop(
            f"{prefix}calendar_day"
        )

    def days_back(self, df: DataFrame, day_col: str, n, out_col: str) -> DataFrame:
        """Add ``out_col`` = the n-th business day strictly before ``day_col``.

        ``n`` is a positive integer or an integer column; it counts back
        whether or not the day itself is a business day.
        """
        n_col = n if isinstance(n, F.Column) else F.lit(int(n))
        tagged = self.tag(df, day_col, prefix="__c_")
        tagged = tagged.withColumn("__target", F.col("__c_prior_business_days") - n_col)
        bd = self.business_days().select(
            F.col("business_day_number").alias("__target"), F.col("business_day").alias(out_col)
        )
        out = tagged.join(bd, "__target", "left")
        return out.drop("__target", "__c_is_weekend", "__c_is_holiday", "__c_is_business_day",
                        "__c_prior_business_days")

    def days_after(self, df: DataFrame, day_col: str, n, out_col: str) -> DataFrame:
        """Add ``out_col`` = the n-th business day strictly after ``day_col``."""
        n_col = n if isinstance(n, F.Column) else F.lit(int(n))
        tagged = self.tag(df, day_col, prefix="__c_")
        # Business days after d are numbered from prior_business_days(d) + is_business_day(d).
        first_after = F.col("__c_prior_business_days") + F.col("__c_is_business_day").cast("int")
        tagged = tagged.withColumn("__target", first_after + n_col - 1)
        bd = self.business_days().select(
            F.col("business_day_number").alias("__target"), F.col("business_day").alias(out_col)
        )
        out = tagged.join(bd, "__target", "left")
        return out.drop("__target", "__c_is_weekend", "__c_is_holiday", "__c_is_business_day",
                        "__c_prior_business_days")

    # Driver-side scalars, for literal bounds that filters can push down.
    # Calendars up to LOCAL_DAYS days answer them from one small collect.
    LOCAL_DAYS = 20_000

    def _local(self):
        if getattr(self, "_local_days", None) is None:
            rows = self.df.select("calendar_day", "is_business_day").collect()
            self._local_days = {r["calendar_day"]: bool(r["is_business_day"]) for r in rows}
        return self._local_days

    def nth_business_day_before(self, day, n: int) -> dt.date:
        if self.n_days <= self.LOCAL_DAYS:
            days = self._local()
            d, seen = _as_date(day), 0
            while True:
                d -= dt.timedelta(days=1)
                if d not in days:
                    raise ValueError(f"calendar {self.start}..{self.end} does not reach {n} business days before {day}")
                if days[d]:
                    seen += 1
                    if seen == n:
                        return d
        row = (
            self.days_back(self.spark.range(1).select(F.lit(_as_date(day)).alias("d")), "d", n, "b")
            .select("b").first()
        )
        if row is None or row["b"] is None:
            raise ValueError(f"calendar {self.start}..{self.end} does not reach {n} business days before {day}")
        return row["b"]

    def is_business_day(self, day) -> bool:
        if self.n_days <= self.LOCAL_DAYS:
            days = self._local()
            if _as_date(day) not in days:
                raise ValueError(f"{day} lies outside calendar {self.start}..{self.end}")
            return days[_as_date(day)]
        row = self.df.where(F.col("calendar_day") == F.lit(_as_date(day))).select("is_business_day").first()
        if row is None:
            raise ValueError(f"{day} lies outside calendar {self.start}..{self.end}")
        return bool(row["is_business_day"])


def day_reason() -> F.Column:
    """'weekend' (tested first), 'holiday' for a weekday holiday, else null."""
    return F.when(F.col("is_weekend"), F.lit("weekend")).when(F.col("is_holiday"), F.lit("holiday"))


def year_periods(ranges: DataFrame, start_col: str = "range_start", end_col: str = "range_end") -> DataFrame:
    """Split each range into calendar-year periods, the first and last clipped.

    Periods tile each range exactly, whatever month it starts in; a range
    whose start is after its end gives no rows.
    """
    return _periods(ranges, start_col, end_col, "year")


def month_periods(ranges: DataFrame, start_col: str = "range_start", end_col: str = "range_end") -> DataFrame:
    """Split each range into calendar-month periods, the first and last clipped."""
    return _periods(ranges, start_col, end_col, "month")


def _periods(ranges: DataFrame, start_col: str, end_col: str, unit: str) -> DataFrame:
    s, e = F.col(start_col), F.col(end_col)
    step = F.expr("INTERVAL 1 YEAR") if unit == "year" else F.expr("INTERVAL 1 MONTH")
    valid = ranges.where(s <= e)
    exploded = valid.withColumn(
        "__unit_start", F.explode(F.sequence(F.trunc(s, unit), F.trunc(e, unit), step))
    )
    unit_end = (
        F.date_sub(F.add_months(F.col("__unit_start"), 12), 1) if unit == "year"
        else F.last_day(F.col("__unit_start"))
    )
    return exploded.withColumn("period_start", F.greatest(F.col("__unit_start"), s)).withColumn(
        "period_end", F.least(unit_end, e)
    ).drop("__unit_start")


def period_table(spark: SparkSession, start, end, unit: str = "year") -> DataFrame:
    """A small table of (period_start, period_end) tiling start..end."""
    ranges = spark.range(1).select(
        F.lit(_as_date(start)).alias("range_start"), F.lit(_as_date(end)).alias("range_end")
    )
    return _periods(ranges, "range_start", "range_end", unit).select("period_start", "period_end")


def period_list(start, end, unit: str = "year") -> list:
    """The same tiling as plain Python dates, for binding period queries on the driver."""
    start, end = _as_date(start), _as_date(end)
    out = []
    cur = start
    while cur <= end:
        if unit == "year":
            unit_end = dt.date(cur.year, 12, 31)
        else:
            nxt = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
            unit_end = nxt - dt.timedelta(days=1)
        pe = min(unit_end, end)
        out.append((cur, pe))
        cur = pe + dt.timedelta(days=1)
    return out
