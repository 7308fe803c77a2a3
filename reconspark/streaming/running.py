"""Streaming jobs over report lines and portal responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reconspark.operators import reconcile as rc
from reconspark.operators.conform import KEY, kept, published_keys, source_keys
from reconspark.sinks.delimited import path_exists
from reconspark.sources.portal import page_records, parse_body, record_count


def _batch_totals(out_path: str, *key: str, **totals: F.Column):
    """foreachBatch writer of each batch's own totals per key; a retried batch replaces its own."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*key).agg(*(total.alias(name) for name, total in totals.items())).write.mode(
            "overwrite").parquet(f"{out_path}/batch={batch_id:012d}")
    return write


def written_totals(spark: SparkSession, out_path: str) -> DataFrame | None:
    """The totals of all batches that were written to the end, or None before the first one."""
    if not path_exists(spark, out_path):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [
        f"{out_path}/{s.getPath().getName()}" for s in fs.listStatus(path)
        if s.isDirectory() and s.getPath().getName().startswith("batch=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    return spark.read.option("basePath", out_path).parquet(*batches) if batches else None


def _start(df: DataFrame, checkpoint: str, sink, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------------------
# Daily totals of report lines
# ---------------------------------------------------------------------------

def start_daily_counts(lines: DataFrame, out_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Count rows and keep the latest load time per (day, business) as lines arrive."""
    keys = kept(source_keys(lines, extra=("loaded_at",)))
    return _start(keys, checkpoint, _batch_totals(
        out_path, *KEY, n_rows=F.count(F.lit(1)), last_loaded_at=F.max("loaded_at")), **kw)


def daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Per day: rows, distinct businesses and latest load time after the batches written so far."""
    totals = written_totals(spark, out_path)
    if totals is None:
        return spark.createDataFrame([], "cut_date date, n_rows bigint, n_businesses bigint, last_loaded_at timestamp_ntz")
    per_key = totals.groupBy(*KEY).agg(F.sum("n_rows").alias("n_rows"), F.max("last_loaded_at").alias("last_loaded_at"))
    return per_key.groupBy("cut_date").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_businesses"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


# ---------------------------------------------------------------------------
# Reconciliation counts over two streams
# ---------------------------------------------------------------------------

def first_page_keys(responses: DataFrame) -> DataFrame:
    """Keys of the records of successful, readable responses, the first of each page only (stateful dedupe).

    Bodies are parsed for the two key fields before repeats are looked for, so
    whole pages are not moved.
    """
    page = ("resource_id", "period_start", "page_offset")
    read = responses.where(F.col("http_status") == 200).select(
        *page, parse_body("body", ("cutoff_date", "business_code")).alias("records"))
    return published_keys(read.where(F.col("records").isNotNull()).dropDuplicates(list(page)).select(F.inline("records")))


def start_reconcile_counts(lines: DataFrame, responses: DataFrame, out_path: str, checkpoint: str,
                           **kw) -> StreamingQuery:
    """Count both sides' rows per key as report lines and portal pages arrive (any day, no cut-off)."""
    src = kept(source_keys(lines)).select(*KEY, F.lit(True).alias("is_source"))
    pub = kept(first_page_keys(responses)).select(*KEY, F.lit(False).alias("is_source"))
    return _start(src.unionByName(pub), checkpoint, _batch_totals(
        out_path, *KEY, n_source=F.count_if(F.col("is_source")), n_published=F.count_if(~F.col("is_source"))), **kw)


def reconcile_counts(spark: SparkSession, out_path: str) -> DataFrame:
    totals = written_totals(spark, out_path)
    if totals is None:
        return spark.createDataFrame([], "cut_date date, business_id bigint, n_source bigint, n_published bigint, "
                                         "difference bigint, status string")
    counts = totals.groupBy(*KEY).agg(*(F.sum(n).cast("bigint").alias(n) for n in ("n_source", "n_published")))
    return rc.with_status(counts).select(*KEY, "n_source", "n_published", "difference", "status")


# ---------------------------------------------------------------------------
# Late arrivals per month
# ---------------------------------------------------------------------------

def start_late_arrivals(lines: DataFrame, settle_days: DataFrame, out_path: str, checkpoint: str,
                        **kw) -> StreamingQuery:
    """Count lines per month of their day, and those loaded after the day was first judged.

    ``settle_days`` is a static (cut_date, settle_day) table joined to the stream.
    """
    keys = kept(source_keys(lines, extra=("loaded_at",)))
    delay = F.datediff(F.to_date("loaded_at"), F.col("settle_day"))
    delays = keys.join(F.broadcast(settle_days), "cut_date", "left").select(
        F.trunc("cut_date", "month").alias("month"), F.when(delay > 0, delay).alias("delay"))
    return _start(delays, checkpoint, _batch_totals(
        out_path, "month", n_rows=F.count(F.lit(1)), n_late=F.count("delay"), max_delay_days=F.max("delay")), **kw)


def late_arrivals(spark: SparkSession, out_path: str) -> DataFrame:
    totals = written_totals(spark, out_path)
    if totals is None:
        return spark.createDataFrame([], "month date, n_rows bigint, n_late bigint, max_delay_days int")
    return totals.groupBy("month").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_late").cast("bigint").alias("n_late"),
        F.max("max_delay_days").cast("int").alias("max_delay_days"))


# ---------------------------------------------------------------------------
# Portal page ingestion
# ---------------------------------------------------------------------------

def start_page_ingest(responses: DataFrame, out_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Ingest first successful responses per page; records and page tallies are written once per page.

    Each micro-batch appends its new pages' records under its own batch
    folder (overwritten if the batch is retried), so every page lands
    exactly once.
    """
    ok = responses.where(F.col("http_status") == 200).dropDuplicates(["resource_id", "period_start", "page_offset"])
    # Bodies are parsed once, for the count and the records; the batch keeps what came of it.
    pages = ok.select(
        "resource_id", "period_start", "page_offset", parse_body("body").alias("parsed"),
        record_count("body").alias("array_size"))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        records = page_records(batch, keep=("resource_id", "period_start", "page_offset"), parsed="parsed")
        records.write.mode("overwrite").parquet(f"{out_path}/records/batch={batch_id:012d}")
        batch.drop("parsed").withColumn("n_records", F.coalesce("array_size", F.lit(0))).write.mode(
            "overwrite").parquet(f"{out_path}/pages/batch={batch_id:012d}")
        batch.unpersist()

    return _start(pages, checkpoint, ingest, **kw)


def page_ingest_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Per (dataset, period): distinct pages ingested, records, and whether an empty page ended it."""
    if not path_exists(spark, f"{out_path}/pages"):
        return spark.createDataFrame([], "resource_id string, period_start date, n_pages bigint, n_records bigint, "
                                         "ended boolean")
    pages = spark.read.parquet(f"{out_path}/pages")
    return pages.groupBy("resource_id", "period_start").agg(
        F.count_distinct("page_offset").alias("n_pages"),
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.coalesce(F.max(F.col("array_size") == 0), F.lit(False)).alias("ended"),
    )
