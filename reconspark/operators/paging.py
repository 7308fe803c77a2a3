"""Offset paging of the portal API, resolved over the stored responses.

A request (dataset, period, offset) is answered by its responses; one succeeds
when its status is 200 and its body is a JSON array, and the first that does is
the page.  Paging starts at offset 0, advances by the records received and
stops at the first empty page; a short page does not stop it.  Pages at offsets
that this never asks for are not used.  The chain is followed on a few narrow
columns per page, one series at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconspark.session import work_path
from reconspark.sources.portal import SERIES as GROUP
from reconspark.sources.portal import without_pages

CHAIN = ("resource_id string, period_start date, period_end date, page_offset long, page_id long, n_records long, "
         "complete boolean")


def _measured(responses: DataFrame) -> DataFrame:
    """Every response without its body, with the records in it; null when it did not succeed."""
    return responses.select(
        *GROUP, "page_offset", "page_limit", "page_id", "fetched_at", "http_status",
        F.when(F.col("http_status") == 200, F.json_array_length("body")).cast("long").alias("n_records"))


def _page_table(responses: DataFrame) -> DataFrame:
    """One row per offset: its page (null ``page_id`` when no response succeeded) and response tallies."""
    ok = F.col("n_records").isNotNull()
    page = F.min(F.when(ok, F.struct("fetched_at", "page_id", "n_records")))
    return _measured(responses).groupBy(*GROUP, "page_offset").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("http_status") != 200).alias("n_failed"),
        F.count_if(F.col("http_status") == 200).alias("n_success"),
        F.first("page_limit", ignorenulls=True).alias("page_limit"),
        page.alias("page"),
    ).select("*", "page.page_id", "page.n_records").drop("page")


def _follow(pages: pd.DataFrame) -> pd.DataFrame:
    """The pages of one series that paging from offset 0 asks for, or the first one that it cannot get."""
    pages = pages.sort_values("page_offset")
    used, wanted = [], 0
    for at, (offset, n) in enumerate(zip(pages["page_offset"], pages["n_records"], strict=True)):
        if offset == wanted and n >= 0:
            used.append(at)
            if n == 0:
                return pages.iloc[used].assign(complete=True)
            wanted += n
    return pages.head(1).assign(page_offset=wanted, page_id=-1, n_records=-1, complete=False)


def page_chain(responses: DataFrame) -> DataFrame:
    """The pages that paging uses, per series; one that cannot be read to its end has one row, not ``complete``."""
    # Missing numbers are -1, as pandas would turn a column with nulls into inexact floats.
    numbers = [F.coalesce(c, F.lit(-1)).alias(c) for c in ("page_id", "n_records")]
    return _page_table(responses).select(*GROUP, "page_offset", *numbers).groupBy(*GROUP).applyInPandas(_follow, CHAIN)


def require_all_read(responses: DataFrame) -> DataFrame:
    """The page chain of all series; raises, before anything is made of it, if one cannot be read to its end."""
    path = work_path(responses.sparkSession, "page-chain")
    page_chain(responses).write.parquet(path)
    chain = responses.sparkSession.read.schema(CHAIN).parquet(path)
    unread = chain.where("NOT complete").first()
    if unread:
        raise RuntimeError(f"portal page never succeeded for {unread['resource_id']} {unread['period_start']}"
                           f" at offset {unread['page_offset']}")
    return chain


def fetched_pages(responses: DataFrame, chain: DataFrame) -> DataFrame:
    """The responses that are pages of ``chain``, with their bodies."""
    unused = _measured(responses).where("n_records IS NOT NULL").select("page_id").join(chain, "page_id", "left_anti")
    return without_pages(responses.where(
        (F.col("http_status") == 200) & F.json_array_length("body").isNotNull()), unused)


def fetch_summary(chain: DataFrame) -> DataFrame:
    """Per (dataset, period): non-empty pages used and records received."""
    return chain.groupBy(*GROUP).agg(
        F.count_if(F.col("n_records") > 0).alias("n_pages"),
        F.sum("n_records").cast("bigint").alias("n_records"),
    )


def page_fetch_audit(responses: DataFrame) -> DataFrame:
    """Per (dataset, period): responses, failures, repeats, pages, records, short pages, completeness."""
    per_offset = _page_table(responses)
    success = per_offset.where(F.col("n_success") > 0)
    ordered = Window.partitionBy(*GROUP).orderBy("page_offset")
    with_links = success.withColumn(
        "__prev_end", F.lag(F.col("page_offset") + F.col("n_records")).over(ordered)
    ).withColumn("__next_offset", F.lead("page_offset").over(ordered))
    last_nonempty = F.max(F.when(F.col("n_records") > 0, F.col("page_offset"))).over(Window.partitionBy(*GROUP))
    with_links = with_links.withColumn("__last_nonempty", last_nonempty)
    link_ok = F.when(F.col("__prev_end").isNull(), F.col("page_offset") == 0).otherwise(
        F.col("page_offset") == F.col("__prev_end"))
    succ = with_links.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum(F.col("n_success") - 1).alias("n_repeated"),
        F.sum(F.coalesce("n_records", F.lit(0))).alias("n_records"),
        F.count_if((F.col("n_records") > 0) & (F.col("n_records") < F.col("page_limit"))
                   & (F.col("page_offset") != F.col("__last_nonempty"))).alias("n_short"),
        F.min(link_ok.cast("int")).alias("__links_ok"),
        F.max_by(F.col("n_records") == 0, F.col("page_offset")).alias("__ends_empty"),
    )
    tallies = per_offset.groupBy(*GROUP).agg(
        F.sum("n_responses").cast("bigint").alias("n_responses"),
        F.sum("n_failed").cast("bigint").alias("n_failed"),
    )
    out = tallies.join(succ, list(GROUP), "left")
    complete = (
        F.coalesce(F.col("__links_ok") == 1, F.lit(False)) & F.coalesce(F.col("__ends_empty"), F.lit(False))
    )
    return out.select(
        *GROUP, "n_responses", "n_failed",
        F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
        F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_short", F.lit(0)).cast("bigint").alias("n_short"),
        complete.alias("complete"),
    )
