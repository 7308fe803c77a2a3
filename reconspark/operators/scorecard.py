"""Monthly scorecards of the companies that answer for the businesses' daily reports.

Reported days come from one aggregate, so everything after it handles days,
never rows.  A day without a company belongs to the latest earlier one that has
one, as companies hand businesses over.  Holes are split by month and counted,
not written out day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconspark.operators.calendar import BusinessCalendar
from reconspark.operators.conform import kept


def company_scorecard(source: DataFrame, calendar: BusinessCalendar, settle_days: int = 2) -> DataFrame:
    """Per month and company: businesses, days due, reported, late and missing, and the share reported on time.

    Every calendar day from a business's first to its last report is due.  A
    report is late when its first line was loaded after the ``settle_days``-th
    business day following it.  A day belongs to the least (entity_type,
    entity_code) pair without nulls among its rows, else to the pair of the
    latest earlier day that has one, else to none.
    """
    pair = F.when(F.col("entity_type").isNotNull() & F.col("entity_code").isNotNull(), F.struct("entity_type", "entity_code"))
    days = kept(source).groupBy("business_id", "cut_date").agg(
        F.min(pair).alias("pair"), F.min("loaded_at").alias("first_loaded_at"))
    ordered = Window.partitionBy("business_id").orderBy("cut_date")
    due = calendar.days_after(days, "cut_date", settle_days, "settle_day").select(
        "business_id", "cut_date",
        F.last("pair", ignorenulls=True).over(ordered).alias("pair"),
        (F.to_date("first_loaded_at") > F.col("settle_day")).cast("long").alias("late"),
        F.lead("cut_date").over(ordered).alias("next_date"),
    )
    reported = due.select("business_id", "pair", F.trunc("cut_date", "month").alias("month"),
                          F.lit(1).cast("long").alias("reported"), "late", F.lit(0).cast("long").alias("missing"))
    first, last = F.date_add("cut_date", 1), F.date_sub("next_date", 1)
    holes = due.where(F.datediff("next_date", "cut_date") > 1).select(
        "business_id", "pair", first.alias("first"), last.alias("last"),
        F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    missing = holes.select(
        "business_id", "pair", "month", F.lit(0).cast("long").alias("reported"), F.lit(0).cast("long").alias("late"),
        (F.datediff(F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1).cast("long").alias("missing"))
    per_business = reported.unionByName(missing).groupBy("month", "pair", "business_id").agg(
        *(F.sum(c).alias(c) for c in ("reported", "late", "missing")))
    return per_business.groupBy("month", "pair").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        *(F.sum(c).alias(f"{c}_days") for c in ("reported", "late", "missing")),
    ).select(
        "month", "pair.entity_type", "pair.entity_code", "n_businesses",
        (F.col("reported_days") + F.col("missing_days")).alias("due_days"), "reported_days", "late_days", "missing_days",
        ((F.col("reported_days") - F.col("late_days")) / (F.col("reported_days") + F.col("missing_days"))).alias("on_time_share"))
