"""Type both sides by their declared column types and key them.

The source extract holds integer codes that must fit unsigned 16-bit columns
and a business id that must fit an unsigned 32-bit column; the portal holds
the same facts as text.  Each value is checked on its own and becomes null
when it breaks its rule.  A row whose key (cut-off day, business id) cannot be
formed is flagged ``rejected`` and kept out of every comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconspark.functions.dates import date_serial
from reconspark.functions.parsing import (
    UINT16_MAX,
    UINT32_MAX,
    decimal_text,
    iso_timestamp_text,
    is_whole_number_text,
    leading_iso_day,
    uint16,
    uint16_text,
    uint32,
    uint32_text,
    whole_number_text,
)
from reconspark.sources.portal import RECORD_FIELDS

KEY = ("cut_date", "business_id")

# Source integer columns declared as unsigned 16-bit.
SOURCE_UINT16 = (
    "entity_type", "entity_code", "business_type", "business_subtype",
    "state", "closed", "participation_type",
)

# Typed source columns, in output order.
SOURCE_TYPED_COLUMNS = (
    "cut_date", "entity_type", "entity_code", "business_type", "business_type_name",
    "business_subtype", "state", "closed", "valid_until", "business_id",
    "participation_type",
)

# Portal record field -> typed published column, for the unsigned 16-bit codes.
PUBLISHED_UINT16 = (
    ("entity_kind", "entity_type"),
    ("entity_code", "entity_code"),
    ("business_kind", "business_type"),
    ("business_subkind", "business_subtype"),
    ("participation_kind", "participation_type"),
)

PUBLISHED_TYPED_COLUMNS = (
    "cut_date", "entity_type", "entity_code", "business_type", "business_subtype",
    "business_id", "participation_type",
)


def _rejected() -> F.Column:
    return F.col("cut_date").isNull() | F.col("business_id").isNull()


def conform_source(reports: DataFrame, extra=()) -> DataFrame:
    """Typed source rows: day of cut_date, codes in range or null, serial day, rejected flag.

    ``extra`` names raw columns to carry through unchanged (e.g. ``loaded_at``).
    """
    typed = reports.select(
        F.to_date("cut_date").alias("cut_date"),
        *[uint16(c).alias(c) for c in ("entity_type", "entity_code", "business_type")],
        F.col("business_type_name"),
        uint16("business_subtype").alias("business_subtype"),
        uint16("state").alias("state"),
        uint16("closed").alias("closed"),
        F.col("valid_until"),
        uint32("business_id").alias("business_id"),
        uint16("participation_type").alias("participation_type"),
        *[F.col(c) for c in extra],
    )
    return typed.withColumn("date_serial", date_serial("cut_date")).withColumn(
        "rejected", _rejected()
    )


def source_keys(reports: DataFrame, extra=()) -> DataFrame:
    """Only the key of each source row (day and checked business id), plus ``extra`` raw columns."""
    return reports.select(
        F.to_date("cut_date").alias("cut_date"),
        uint32("business_id").alias("business_id"),
        *[F.col(c) for c in extra],
    )


def published_key_columns(records: DataFrame) -> list:
    return [
        leading_iso_day("cutoff_date").alias("cut_date"),
        uint32_text("business_code").alias("business_id"),
    ]


def conform_published(records: DataFrame, extra=()) -> DataFrame:
    """Typed published rows from portal records, with serial day and rejected flag."""
    typed = records.select(
        *[F.col(c) for c in extra],
        leading_iso_day("cutoff_date").alias("cut_date"),
        uint16_text("entity_kind").alias("entity_type"),
        uint16_text("entity_code").alias("entity_code"),
        uint16_text("business_kind").alias("business_type"),
        uint16_text("business_subkind").alias("business_subtype"),
        uint32_text("business_code").alias("business_id"),
        uint16_text("participation_kind").alias("participation_type"),
    )
    return typed.withColumn("date_serial", date_serial("cut_date")).withColumn(
        "rejected", _rejected()
    )


def published_keys(records: DataFrame, extra=()) -> DataFrame:
    return records.select(*published_key_columns(records), *[F.col(c) for c in extra])


def kept(df: DataFrame) -> DataFrame:
    """Rows whose key could be formed."""
    return df.where(F.col("cut_date").isNotNull() & F.col("business_id").isNotNull())


def reject_reason() -> F.Column:
    """'null_cut_date' (checked first) or 'null_business_id'; null for a keyed row."""
    return (
        F.when(F.col("cut_date").isNull(), F.lit("null_cut_date"))
        .when(F.col("business_id").isNull(), F.lit("null_business_id"))
    )


def rejected_rows(df: DataFrame, side: str) -> DataFrame:
    """Rows of one side whose key cannot be formed, tagged with side and reason."""
    return df.where(F.col("cut_date").isNull() | F.col("business_id").isNull()).select(
        F.lit(side).alias("side"), reject_reason().alias("reason"), *df.columns
    )


def rejected_counts(source: DataFrame, published: DataFrame) -> DataFrame:
    """Rejected rows per (side, reason): a single pass over each side's key columns."""
    def side_counts(df, side):
        return (
            df.select(reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(side).alias("side"), "reason", "n_rows")
        )

    return side_counts(source, "source").unionByName(side_counts(published, "published"))


# ----------------------------------------------------------------------------
# Conformance reports
# ----------------------------------------------------------------------------

def _checks_source():
    """(column, raw value, converted value) per declared source column."""
    checks = [("cut_date", F.col("cut_date"), F.to_date("cut_date"))]
    checks.append(("business_id", F.col("business_id"), uint32("business_id")))
    for c in ("entity_type", "entity_code", "business_type", "business_subtype",
              "state", "closed", "participation_type"):
        checks.append((c, F.col(c), uint16(c)))
    return checks


def _checks_published():
    checks = [("cutoff_date", F.col("cutoff_date"), iso_timestamp_text("cutoff_date"))]
    checks.append(("business_code", F.col("business_code"), uint32_text("business_code")))
    for field, _ in PUBLISHED_UINT16:
        checks.append((field, F.col(field), uint16_text(field)))
    return checks


def _report_side(df: DataFrame, side: str, checks, present_columns) -> DataFrame:
    aggs = []
    names = []
    for name, raw, converted in checks:
        if name in present_columns:
            aggs.append(F.count_if(raw.isNotNull()).alias(f"{name}__present"))
            aggs.append(F.count_if(raw.isNotNull() & converted.isNotNull()).alias(f"{name}__converted"))
        names.append(name)
    row = df.agg(*aggs) if aggs else df.limit(1).select(F.lit(1).alias("_"))
    stacked = []
    for name in names:
        if name in present_columns:
            stacked.append(F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__present").cast("bigint").alias("n_present"),
                F.col(f"{name}__converted").cast("bigint").alias("n_converted"),
                F.lit(False).alias("absent"),
            ))
        else:
            stacked.append(F.struct(
                F.lit(name).alias("column_name"),
                F.lit(0).cast("bigint").alias("n_present"),
                F.lit(0).cast("bigint").alias("n_converted"),
                F.lit(True).alias("absent"),
            ))
    out = row.select(F.inline(F.array(*stacked)))
    return out.select(
        F.lit(side).alias("side"), "column_name", "n_present", "n_converted",
        (F.col("n_present") - F.col("n_converted")).alias("n_failed"), "absent",
    )


def conformance_report(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Per declared column of each side: values present, converted, failed, and absence.

    A source column is absent when the extract lacks it; a portal field is
    absent when no record carries it (every record holds null for it).
    Each side is scanned once with one aggregate of conditional counts.
    """
    src = _report_side(reports, "source", _checks_source(), set(reports.columns))
    # A portal field is absent when no record has it; the counts are then 0.
    pub_checks = _checks_published()
    pub = _report_side(records, "published", pub_checks, set(records.columns))
    pub = pub.withColumn("absent", F.col("n_present") == 0)
    return src.unionByName(pub)


def invalid_code_values(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Raw values that fail their declared type, per side and column, with occurrences."""
    src_cols = [(c, UINT16_MAX) for c in SOURCE_UINT16] + [("business_id", UINT32_MAX)]
    src = reports.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw"),
                 (F.col(c).isNotNull() & ~F.col(c).between(0, hi)).alias("bad"))
        for c, hi in src_cols
    ])).alias("v")).select("v.*").where("bad")
    src = src.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("source").alias("side"), "column_name", "raw", "n_rows")

    pub_cols = [(f, UINT16_MAX) for f, _ in PUBLISHED_UINT16] + [("business_code", UINT32_MAX)]
    pub = records.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.col(f).alias("raw"),
                 (F.col(f).isNotNull() & whole_number_text(f, hi).isNull()).alias("bad"))
        for f, hi in pub_cols
    ])).alias("v")).select("v.*").where("bad")
    pub = pub.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("published").alias("side"), "column_name", "raw", "n_rows")
    return src.unionByName(pub)


def _field_values(records: DataFrame, fields) -> DataFrame:
    """(field, raw) pairs of the named record fields, absent fields left out."""
    return records.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in fields
    ])).alias("v")).select("v.*").where(F.col("raw").isNotNull())


def cast_declared_types(records: DataFrame) -> DataFrame:
    """Per (field, distinct text): records holding it and its value under the declared type."""
    fields = [f for f, _ in PUBLISHED_UINT16] + ["business_code"]
    counted = _field_values(records, fields).groupBy("field", "raw").agg(
        F.count(F.lit(1)).alias("n_records"))
    value = (
        F.when(F.col("field") == "business_code", whole_number_text("raw", UINT32_MAX))
        .otherwise(whole_number_text("raw", UINT16_MAX))
    )
    return counted.select("field", "raw", "n_records", value.cast("bigint").alias("value"))


def parse_numeric_fields(records: DataFrame) -> DataFrame:
    """Per (field, distinct text): records holding it and its decimal value, null when not a numeral."""
    fields = ("entity_kind", "entity_code", "business_kind", "business_subkind",
              "business_code", "participation_kind")
    counted = _field_values(records, fields).groupBy("field", "raw").agg(
        F.count(F.lit(1)).alias("n_records"))
    return counted.select("field", "raw", "n_records", decimal_text("raw").alias("value"))


def parse_cut_dates(records: DataFrame) -> DataFrame:
    """Per distinct cutoff_date text: records holding it and the parsed timestamp, or null."""
    counted = (
        records.where(F.col("cutoff_date").isNotNull())
        .groupBy(F.col("cutoff_date").alias("raw"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    return counted.select("raw", "n_records", iso_timestamp_text("raw").alias("parsed"))


def flatten_pages(records: DataFrame) -> DataFrame:
    """Records with their page coordinates, every field as its exact text."""
    return records.select(
        "resource_id", "period_start", "page_offset", "position", *RECORD_FIELDS
    )


__all__ = [
    "KEY", "conform_source", "conform_published", "source_keys", "published_keys", "kept",
    "rejected_rows", "rejected_counts", "conformance_report", "invalid_code_values",
    "cast_declared_types", "parse_numeric_fields", "parse_cut_dates", "flatten_pages",
    "is_whole_number_text",
]
