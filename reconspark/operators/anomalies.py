"""Learned expectations of daily volume: unusual days and next-month forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconspark.operators.conform import KEY, kept
from reconspark.operators.reconcile import count_keys

# Robust z-score above which a day's count is unusual (median and MAD based).
UNUSUAL_Z = 3.5
# Share of the usual count, and number of lines, that the spread is never below.
LEAST_SPREAD_SHARE, LEAST_SPREAD = 0.1, 0.5
# Age at which a day counts half as much in a forecast.
HALF_LIFE_DAYS = 28.0
# Scale that makes the median absolute deviation comparable to a standard deviation.
MAD_SCALE = 1.4826


def unusual_daily_counts(source: DataFrame, published: DataFrame, z: float = UNUSUAL_Z) -> DataFrame:
    """Days whose line count on either side is far from the business's usual count.

    Usual is the median of the business's daily source counts, or of its
    published ones when the source never has it.  Spread is the scaled median
    absolute deviation, with a floor, so that one line more or less is not
    unusual for a steady business.  A day is unusual when its robust z-score
    exceeds ``z``, or when one side has no line while the other has some.
    """
    counts = count_keys(kept(source).select(*KEY), kept(published).select(*KEY))
    median = lambda value: F.percentile_approx(value, 0.5, 10000)
    has = lambda side: F.when(F.col(side) > 0, F.col(side))
    usual = counts.groupBy("business_id").agg(
        F.coalesce(median(has("n_source")), median(has("n_published"))).alias("usual_lines"),
        (F.max("n_source") > 0).alias("in_source"))
    placed = counts.join(usual, "business_id")
    learned = F.when(F.col("in_source"), has("n_source")).otherwise(has("n_published"))
    deviation = placed.groupBy("business_id").agg(median(F.abs(learned - F.col("usual_lines"))).alias("mad"))
    spread = F.greatest(F.col("mad") * MAD_SCALE, F.col("usual_lines") * LEAST_SPREAD_SHARE, F.lit(LEAST_SPREAD))
    sides = F.inline(F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"n_{side}").cast("bigint").alias("n_rows"))
                               for side in ("source", "published"))))
    return (
        placed.join(deviation, "business_id").select("business_id", "cut_date", "usual_lines", spread.alias("spread"), sides)
        .select("business_id", "cut_date", "side", "n_rows", F.col("usual_lines").cast("bigint"),
                F.col("spread").cast("double"),
                (F.abs(F.col("n_rows") - F.col("usual_lines")) / F.col("spread")).cast("double").alias("robust_z"))
        .where((F.col("robust_z") > z) | (F.col("n_rows") == 0))
    )


def forecast_report_volume(source: DataFrame, as_of, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Expected lines per day for each open business over the calendar month after ``as_of``.

    The forecast of a day is the mean of the business's lines on the same
    weekday over its whole history up to ``as_of``.  Newer days weigh more, and
    days without lines count as 0.  ``source`` has the key and ``closed``;
    a business that has reported itself closed gets no forecast.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    nxt = dt.date(as_of.year + (as_of.month == 12), as_of.month % 12 + 1, 1)
    end = dt.date(nxt.year + (nxt.month == 12), nxt.month % 12 + 1, 1) - dt.timedelta(days=1)
    age = F.datediff(F.lit(as_of), "cut_date")
    weight = lambda days: F.pow(F.lit(0.5), days / F.lit(half_life_days))
    by_weekday = (
        kept(source).where(F.col("cut_date") <= F.lit(as_of))
        .groupBy("business_id", F.weekday("cut_date").alias("weekday"))
        .agg(F.sum(weight(age)).alias("lines"), F.min("cut_date").alias("first"), F.max("closed").alias("closed"))
    )
    open_ones = by_weekday.groupBy("business_id").agg(
        F.min("first").alias("first_date"), F.max("closed").alias("closed")).where("coalesce(closed, 0) <> 1")
    days = open_ones.select(
        "business_id", "first_date", F.explode(F.sequence(F.lit(nxt), F.lit(end))).alias("forecast_date")
    ).withColumn("weekday", F.weekday("forecast_date"))
    # Age of the weekday's last day, how often it has come since the first report, and the sum of those days' weights.
    newest = F.pmod(F.lit(as_of.weekday()) - F.col("weekday"), F.lit(7))
    n_days = F.greatest(F.floor((F.datediff(F.lit(as_of), "first_date") - newest) / 7) + 1, F.lit(0))
    total = weight(newest) * (1 - weight(7 * n_days)) / (1 - weight(F.lit(7)))
    return days.join(by_weekday.select("business_id", "weekday", "lines"), ["business_id", "weekday"], "left").select(
        "business_id", "forecast_date",
        F.when(n_days > 0, F.coalesce("lines", F.lit(0.0)) / total).otherwise(0.0).cast("double").alias("expected_lines"),
        n_days.cast("bigint").alias("n_history_days"),
    )
