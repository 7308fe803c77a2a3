"""Holes in each business's daily report series.

A business is expected to report every calendar day between its own first and
last reported day; weekends and holidays count.  Only interior days can be
missing, so a business that stops reporting has no trailing gap (see
:func:`silent_businesses` for those).

Plan shape: (business, day) pairs are made distinct with a map-side combined
aggregate, then one exchange by business orders each business's distinct days
for ``lead``.  A business's partition holds its distinct days only (bounded by
the calendar span, never by its row count), and holes are generated with
``sequence`` only where the next reported day is more than one day away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconspark.functions.dates import weekdays_between
from reconspark.operators.conform import kept


def reported_days(source: DataFrame) -> DataFrame:
    """Distinct (business_id, cut_date) of kept rows, with the rows of each day."""
    return kept(source).groupBy("business_id", "cut_date").agg(F.count(F.lit(1)).alias("n_rows"))


def _with_span_and_next(days: DataFrame) -> DataFrame:
    ordered = Window.partitionBy("business_id").orderBy("cut_date")
    whole = Window.partitionBy("business_id")
    return days.select(
        "business_id",
        "cut_date",
        F.lead("cut_date").over(ordered).alias("next_date"),
        F.min("cut_date").over(whole).alias("first_date"),
        F.max("cut_date").over(whole).alias("last_date"),
        F.count(F.lit(1)).over(whole).cast("int").alias("reported_days"),
    )


def gap_runs(source: DataFrame) -> DataFrame:
    """Maximal runs of consecutive missing days per business, with weekday counts."""
    holes = _with_span_and_next(reported_days(source)).where(
        F.datediff("next_date", "cut_date") > 1
    )
    start = F.date_add("cut_date", 1)
    end = F.date_sub("next_date", 1)
    return holes.select(
        "business_id",
        start.alias("gap_start"),
        end.alias("gap_end"),
        (F.datediff("next_date", "cut_date") - 1).cast("int").alias("n_days"),
        weekdays_between(start, end).alias("weekdays"),
    )


def report_holes(source: DataFrame) -> DataFrame:
    """Per hole in a business's series, the reported days around it, with the business's span and reported days."""
    return _with_span_and_next(reported_days(source)).where(F.datediff("next_date", "cut_date") > 1)


def holes_between(days: DataFrame) -> DataFrame:
    """``business_id, cut_date, next_date`` of each hole between distinct reported days."""
    ordered = Window.partitionBy("business_id").orderBy("cut_date")
    return days.select("business_id", "cut_date", F.lead("cut_date").over(ordered).alias("next_date")).where(
        F.datediff("next_date", "cut_date") > 1)


def days_of_holes(holes: DataFrame, since=None) -> DataFrame:
    """One row per missing day of the given holes, on or after ``since`` if given."""
    lo = F.date_add("cut_date", 1)
    if since is not None:
        lo = F.greatest(lo, F.lit(since).cast("date"))
        holes = holes.where(F.date_sub("next_date", 1) >= F.lit(since).cast("date"))
    return holes.select(
        "business_id",
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("expected_days"),
        "reported_days",
        F.explode(F.sequence(lo, F.date_sub("next_date", 1))).alias("missing_date"),
    )


def missing_dates(source: DataFrame, since=None) -> DataFrame:
    """One row per business and calendar day inside its span with no row.

    ``since`` keeps only missing days on or after that date; spans and counts
    still describe the whole history, because the cut is applied after the
    holes are found, never to the input.
    """
    return days_of_holes(report_holes(source), since)


def reporting_coverage(source: DataFrame) -> DataFrame:
    """Per business: span, calendar days in it, distinct days reported, missing days, share."""
    per_business = reported_days(source).groupBy("business_id").agg(
        F.min("cut_date").alias("first_date"),
        F.max("cut_date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("reported_days"),
    )
    expected = (F.datediff("last_date", "first_date") + 1).cast("int")
    return per_business.select(
        "business_id", "first_date", "last_date",
        expected.alias("expected_days"),
        "reported_days",
        (expected - F.col("reported_days")).cast("int").alias("missing_days"),
        (F.col("reported_days") / expected).cast("double").alias("coverage"),
    )


def expected_report_days(source: DataFrame) -> DataFrame:
    """Every day of each business's span, marked reported or not, with its row count.

    Each reported day emits itself and the hole up to the next reported day in
    one ``explode``, so the series is generated in a single pass.
    """
    ordered = Window.partitionBy("business_id").orderBy("cut_date")
    days = reported_days(source).withColumn("next_date", F.lead("cut_date").over(ordered))
    this_day = F.array(F.struct(
        F.col("cut_date").alias("report_day"), F.lit(True).alias("reported"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    ))
    hole = F.transform(
        F.sequence(F.date_add("cut_date", 1), F.date_sub("next_date", 1)),
        lambda d: F.struct(d.alias("report_day"), F.lit(False).alias("reported"),
                           F.lit(0).cast("bigint").alias("n_rows")),
    )
    entries = F.when(F.datediff("next_date", "cut_date") > 1, F.concat(this_day, hole)).otherwise(this_day)
    return days.select("business_id", F.inline(entries))


def silent_businesses(source: DataFrame, settled_end) -> DataFrame:
    """Businesses whose last day up to ``settled_end`` is before it and that never closed.

    ``days_silent`` counts calendar days from that last day to the settled end.
    """
    end = F.lit(settled_end).cast("date")
    rows = kept(source).where(F.col("cut_date") <= end)
    per_business = rows.groupBy("business_id").agg(
        F.max("cut_date").alias("last_date"),
        F.max(F.when(F.col("closed") == 1, F.lit(1)).otherwise(F.lit(0))).alias("ever_closed"),
    )
    return per_business.where((F.col("last_date") < end) & (F.col("ever_closed") == 0)).select(
        "business_id", "last_date", F.datediff(end, F.col("last_date")).cast("int").alias("days_silent")
    )


def stray_dates(source: DataFrame, window_start, window_end) -> DataFrame:
    """Rows dated outside the history window, and how far they would widen the span.

    ``span_days_added`` is the distance to the business's in-window span (null
    when the business has no in-window rows).
    """
    lo, hi = F.lit(window_start).cast("date"), F.lit(window_end).cast("date")
    days = reported_days(source)
    inside = F.col("cut_date").between(lo, hi)
    spans = days.where(inside).groupBy("business_id").agg(
        F.min("cut_date").alias("span_start"), F.max("cut_date").alias("span_end")
    )
    outside = days.where(~inside)
    added = (
        F.when(F.col("cut_date") < F.col("span_start"), F.datediff("span_start", "cut_date"))
        .when(F.col("cut_date") > F.col("span_end"), F.datediff("cut_date", "span_end"))
    )
    return outside.join(spans, "business_id", "left").select(
        "business_id", "cut_date", F.col("n_rows").cast("bigint").alias("n_rows"),
        added.cast("int").alias("span_days_added"),
    )


def business_day_gaps(source: DataFrame, calendar) -> DataFrame:
    """Missing report days counted on business days only.

    Business days are numbered by the calendar, so the business days of a
    span are a range of numbers; reported business days split that range and
    only the numbers between consecutive reported ones (and the span's ends)
    are generated.  ``calendar`` is a :class:`~reconspark.operators.calendar.BusinessCalendar`
    covering every reported day.
    """
    days = reported_days(source).select("business_id", "cut_date")
    tagged = calendar.tag(days, "cut_date")
    spans = tagged.groupBy("business_id").agg(
        F.min_by(F.struct("prior_business_days", "is_business_day"), "cut_date").alias("first"),
        F.max_by(F.struct("prior_business_days", "is_business_day"), "cut_date").alias("last"),
        F.count_if(F.col("is_business_day")).cast("int").alias("reported_days"),
    )
    lo = F.col("first.prior_business_days")
    hi = F.col("last.prior_business_days") + F.col("last.is_business_day").cast("int") - 1
    spans = spans.select(
        "business_id", lo.alias("lo"), hi.alias("hi"),
        F.greatest(hi - lo + 1, F.lit(0)).cast("int").alias("expected_days"), "reported_days",
    )
    numbers = tagged.where("is_business_day").select(
        "business_id", F.col("prior_business_days").alias("number"))
    bounds = spans.select("business_id", F.explode(F.array(F.col("lo") - 1, F.col("hi") + 1)).alias("number"))
    ordered = Window.partitionBy("business_id").orderBy("number")
    points = numbers.unionByName(bounds).withColumn("next_number", F.lead("number").over(ordered))
    holes = points.where(F.col("next_number") - F.col("number") > 1).select(
        "business_id",
        F.explode(F.sequence(F.col("number") + 1, F.col("next_number") - 1)).alias("business_day_number"),
    )
    missing = holes.join(calendar.business_days(), "business_day_number", "inner")
    return missing.join(spans, "business_id", "inner").select(
        "business_id", "expected_days", "reported_days", F.col("business_day").alias("missing_date")
    )


def late_corrections(source: DataFrame, calendar) -> DataFrame:
    """Keys with lines loaded after the day was first judged (2nd business day after it)."""
    rows = kept(source).select("cut_date", "business_id", "loaded_at")
    settle = calendar.days_after(rows.select("cut_date").distinct(), "cut_date", 2, "settle_day")
    tagged = rows.join(F.broadcast(settle) if calendar.n_days <= 1_000_000 else settle, "cut_date", "left")
    late = F.to_date("loaded_at") > F.col("settle_day")
    per_key = tagged.groupBy("cut_date", "business_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.first("settle_day").alias("settle_day"),
        F.max(F.when(late, F.col("loaded_at"))).alias("last_loaded_at"),
    )
    return per_key.where(F.col("n_late") > 0)
