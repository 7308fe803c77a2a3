"""The open-data portal's paged API responses, turned into records.

A response row carries the request (dataset, period, offset), its HTTP status
and the raw JSON body.  Only successful responses count, each request offset
once: repeated fetches of one page return the same body.  Which response is
used is settled on narrow columns; page bodies, the bulk of the data, are read
where they lie and never sorted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one portal record, in the portal's key order; all are text.
RECORD_FIELDS = (
    "cutoff_date", "entity_kind", "entity_code", "entity_name",
    "business_kind", "business_subkind", "business_code", "participation_kind",
)

SERIES = ("resource_id", "period_start", "period_end")

# Page ids that are broadcast at once; more of them are taken in several parts.
BROADCAST_IDS = 2_000_000


def has_array() -> F.Column:
    """Whether a response succeeded: status 200 and a body that holds an array."""
    return F.coalesce((F.col("http_status") == 200) & F.ltrim("body").startswith("["), F.lit(False))


def without_pages(responses: DataFrame, page_ids: DataFrame) -> DataFrame:
    """``responses`` without some ``page_id`` values, which are counted first and broadcast in parts of bounded size."""
    parts = -(-page_ids.count() // BROADCAST_IDS)
    for part in range(parts):
        some = page_ids if parts == 1 else page_ids.where(F.pmod(F.xxhash64("page_id"), F.lit(parts)) == part)
        responses = responses.join(F.broadcast(some), "page_id", "left_anti")
    return responses


def successful_pages(responses: DataFrame) -> DataFrame:
    """The earliest successful response of each (resource_id, period_start, period_end, page_offset)."""
    earliest = Window.partitionBy(*SERIES, "page_offset").orderBy("fetched_at", "page_id")
    repeated = (
        responses.where(has_array()).select(*SERIES, "page_offset", "fetched_at", "page_id")
        .withColumn("attempt", F.row_number().over(earliest)).where("attempt > 1").select("page_id")
    )
    return without_pages(responses.where(has_array()), repeated)


def parse_body(body, fields=RECORD_FIELDS) -> F.Column:
    """The body's JSON array of records with the given fields; null for a body that is not an array."""
    body = F.col(body) if isinstance(body, str) else body
    records = T.ArrayType(T.StructType([T.StructField(f, T.StringType(), True) for f in fields]))
    return F.when(F.ltrim(body).startswith("["), F.from_json(body, records))


def page_records(pages: DataFrame, keep=("resource_id", "period_start", "period_end", "page_offset"),
                 parsed: str | None = None) -> DataFrame:
    """One row per record of the given pages, with its 0-based position in the array.

    ``parsed`` names a column that already holds the parsed bodies.
    """
    exploded = pages.select(
        *keep, F.posexplode(F.col(parsed) if parsed else parse_body("body")).alias("position", "record")
    )
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        *[F.col("record").getField(f).alias(f) for f in RECORD_FIELDS],
    )


def record_count(body) -> F.Column:
    """Records in a body array; null when the body is not an array."""
    return F.array_size(parse_body(body))


def published_records(responses: DataFrame) -> DataFrame:
    """All records of the portal, each successful page used once."""
    return page_records(successful_pages(responses))
