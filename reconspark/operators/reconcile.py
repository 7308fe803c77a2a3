"""Count-based reconciliation of the source against its published copy.

Both sides are reduced to their key columns and tagged, appended, and counted
in a single aggregate: one hash exchange, with partial counts combined
map-side, so a business holding a large share of all rows still spreads over
many tasks (its keys differ by day).  A full outer join of two pre-counted
sides would need two exchanges.

Status of a key, first match wins:

====================  ====================================
n_published = 0       ``missing_in_published``
n_source = 0          ``missing_in_source``
counts equal          ``match``
otherwise             ``count_mismatch``
====================  ====================================

Only counts are compared: equal counts with different attributes are a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconspark.operators.conform import KEY, kept

MATCH = "match"
COUNT_MISMATCH = "count_mismatch"
MISSING_IN_PUBLISHED = "missing_in_published"
MISSING_IN_SOURCE = "missing_in_source"
STATUSES = (MATCH, COUNT_MISMATCH, MISSING_IN_PUBLISHED, MISSING_IN_SOURCE)


def classify_status(n_source="n_source", n_published="n_published") -> F.Column:
    s, p = F.col(n_source), F.col(n_published)
    return (
        F.when(p == 0, F.lit(MISSING_IN_PUBLISHED))
        .when(s == 0, F.lit(MISSING_IN_SOURCE))
        .when(s == p, F.lit(MATCH))
        .otherwise(F.lit(COUNT_MISMATCH))
    )


def tagged_keys(source: DataFrame, published: DataFrame, key=KEY, carry=()) -> DataFrame:
    """Kept key rows of both sides with an ``is_source`` tag; ``carry`` columns ride along."""
    s = kept(source).select(*key, *carry, F.lit(True).alias("is_source"))
    p = kept(published).select(*key, *carry, F.lit(False).alias("is_source"))
    return s.unionByName(p)


def count_keys(source: DataFrame, published: DataFrame, key=KEY) -> DataFrame:
    """n_source and n_published per key present on either side (0 when absent)."""
    return tagged_keys(source, published, key).groupBy(*key).agg(
        F.count_if(F.col("is_source")).alias("n_source"),
        F.count_if(~F.col("is_source")).alias("n_published"),
    )


def with_status(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "difference", F.col("n_source") - F.col("n_published")
    ).withColumn("status", classify_status())


def reconcile_counts(source: DataFrame, published: DataFrame, key=KEY) -> DataFrame:
    """Per key: n_source, n_published, difference = n_source - n_published, status."""
    return with_status(count_keys(source, published, key)).select(
        *key, "n_source", "n_published", "difference", "status"
    )


def keys_with_status(reconciliation: DataFrame, status: str, key=KEY) -> DataFrame:
    return reconciliation.where(F.col("status") == status)


def flagged_rows(side: DataFrame, reconciliation: DataFrame, statuses, key=KEY) -> DataFrame:
    """Every kept row of ``side`` whose key has one of ``statuses``, with that status.

    Every row and repeat of a flagged key is returned, not just the surplus.
    The join is a plain equi-join; adaptive execution turns it into a
    broadcast when the flagged keys turn out small, and splits skewed keys.
    """
    flagged = reconciliation.where(F.col("status").isin(list(statuses))).select(*key, "status")
    return kept(side).join(flagged, list(key), "inner")


def rows_missing_in_published(source: DataFrame, reconciliation: DataFrame, columns) -> DataFrame:
    return flagged_rows(source, reconciliation, [MISSING_IN_PUBLISHED]).select(*columns, "status")


def rows_missing_in_source(published: DataFrame, reconciliation: DataFrame, columns) -> DataFrame:
    return flagged_rows(published, reconciliation, [MISSING_IN_SOURCE]).select(*columns, "status")


def counted_rows(published: DataFrame, source: DataFrame, status: str, columns) -> DataFrame:
    """Every kept published row whose key has ``status``, with the published side read once.

    Published rows are dear to read, as they are parsed from page bodies.  So
    they are counted per key where the join with the source's counts needs them
    anyway, instead of once for the reconciliation and once for the rows.
    """
    n_source = kept(source).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_source"))
    rows = kept(published).withColumn("n_published", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))
    return with_status(rows.join(n_source, list(KEY), "left").fillna(0, ["n_source"])).where(
        F.col("status") == status).select(*columns, "status")


def mismatch_rows(side: DataFrame, reconciliation: DataFrame, columns) -> DataFrame:
    return flagged_rows(side, reconciliation, [COUNT_MISMATCH]).select(*columns, "status")


def status_counts(reconciliation: DataFrame) -> DataFrame:
    """Per status that occurs: keys and the rows they hold on each side."""
    return reconciliation.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("n_source").cast("bigint").alias("n_source_rows"),
        F.sum("n_published").cast("bigint").alias("n_published_rows"),
    )


def mismatch_dates(reconciliation: DataFrame) -> DataFrame:
    """Days holding a key present on both sides with unequal counts."""
    return (
        reconciliation.where(F.col("status") == COUNT_MISMATCH)
        .groupBy("cut_date")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.sum("n_source").cast("bigint").alias("n_source_rows"),
            F.sum("n_published").cast("bigint").alias("n_published_rows"),
        )
    )


def daily_status_trend(reconciliation: DataFrame) -> DataFrame:
    """Per day: keys and keys of each status (0 when none)."""
    return reconciliation.groupBy("cut_date").agg(
        F.count(F.lit(1)).alias("n_keys"),
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in STATUSES],
    )


def entity_discrepancy_rollup(source: DataFrame, published: DataFrame) -> DataFrame:
    """Per (month, reporting entity): keys, keys not matching, and summed |difference|.

    A key's entity is the least (entity_type, entity_code) pair with both
    codes valid among its rows on either side; null when there is none.
    """
    entity = F.when(
        F.col("entity_type").isNotNull() & F.col("entity_code").isNotNull(),
        F.struct("entity_type", "entity_code"),
    )
    tagged = tagged_keys(
        source.withColumn("entity", entity), published.withColumn("entity", entity), carry=("entity",)
    )
    per_key = with_status(
        tagged.groupBy(*KEY).agg(
            F.count_if(F.col("is_source")).alias("n_source"),
            F.count_if(~F.col("is_source")).alias("n_published"),
            F.min("entity").alias("entity"),
        )
    )
    return per_key.groupBy(
        F.trunc("cut_date", "month").alias("month"),
        F.col("entity.entity_type").alias("entity_type"),
        F.col("entity.entity_code").alias("entity_code"),
    ).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("status") != MATCH).alias("n_not_match"),
        F.sum(F.abs("difference")).cast("bigint").alias("rows_difference"),
    )


ATTRIBUTES = ("entity_type", "entity_code", "business_type", "business_subtype", "participation_type")


def attribute_mismatches(source: DataFrame, published: DataFrame) -> DataFrame:
    """Keys with equal non-zero counts whose multisets of attribute tuples differ.

    Tuples are counted per side in one aggregate over (key, tuple); a second
    aggregate per key sums each side's surplus.  Nulls group with nulls.
    """
    per_tuple = tagged_keys(source, published, carry=ATTRIBUTES).groupBy(*KEY, *ATTRIBUTES).agg(
        F.count_if(F.col("is_source")).alias("s"),
        F.count_if(~F.col("is_source")).alias("p"),
    )
    per_key = per_tuple.groupBy(*KEY).agg(
        F.sum("s").alias("n_source"),
        F.sum("p").alias("n_published"),
        F.sum(F.greatest(F.col("s") - F.col("p"), F.lit(0))).alias("source_only"),
        F.sum(F.greatest(F.col("p") - F.col("s"), F.lit(0))).alias("published_only"),
    )
    return per_key.where(
        (F.col("n_source") == F.col("n_published"))
        & (F.col("n_source") > 0)
        & (F.col("source_only") > 0)
    ).select(
        *KEY,
        F.col("n_source").cast("bigint").alias("n_rows"),
        F.col("source_only").cast("bigint").alias("source_only"),
        F.col("published_only").cast("bigint").alias("published_only"),
    )


def corrections(source: DataFrame, published: DataFrame) -> DataFrame:
    """Copies of rows to add to or remove from the published side so that it holds exactly the source's rows.

    Rows are the same when their key and all attributes are; nulls equal nulls.
    """
    surplus = F.count_if(F.col("is_source")) - F.count_if(~F.col("is_source"))
    return (
        tagged_keys(source, published, carry=ATTRIBUTES).groupBy(*KEY, *ATTRIBUTES).agg(surplus.alias("surplus"))
        .where(F.col("surplus") != 0)
        .select(F.when(F.col("surplus") > 0, "add").otherwise("remove").alias("action"), *KEY, *ATTRIBUTES,
                F.abs("surplus").alias("n_copies"))
    )


def load_counts(source: DataFrame, published: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """Rows loaded per side and rows in each finding, all six labels, 0 when empty.

    Finding sizes follow from the reconciliation's per-key counts, so no detail
    table has to be built to count it.
    """
    loaded = source.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("loaded_source").alias("label"), F.col("n").alias("n_rows")
    ).unionByName(
        published.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("loaded_published").alias("label"), F.col("n").alias("n_rows")
        )
    )
    s, p, st = F.col("n_source"), F.col("n_published"), F.col("status")
    findings = reconciliation.agg(
        F.sum(F.when(st == MISSING_IN_PUBLISHED, s).otherwise(0)).alias("missing_in_published"),
        F.sum(F.when(st == MISSING_IN_SOURCE, p).otherwise(0)).alias("missing_in_source"),
        F.sum(F.when(st == COUNT_MISMATCH, s).otherwise(0)).alias("mismatch_rows_source"),
        F.sum(F.when(st == COUNT_MISMATCH, p).otherwise(0)).alias("mismatch_rows_published"),
    )
    stacked = findings.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("label"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n_rows"))
        for c in ("missing_in_published", "missing_in_source", "mismatch_rows_source",
                  "mismatch_rows_published")
    ])))
    return loaded.unionByName(stacked)
