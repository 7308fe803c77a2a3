"""Missing report days kept up to date per business while lines stream in.

The state of a business is its runs of reported days, so it grows with its
holes and not with its lines.  A batch writes only what it changed: days that
came to be missing, days that a late line filled, and spans that grew.  The
present state is the newest word on each day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from reconspark.operators.conform import kept, source_keys
from reconspark.sinks.delimited import path_exists

# A row without a day tells a business's span; one with a day, whether that day is missing.
CHANGES = "business_id bigint, day date, missing boolean, first_date date, last_date date"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EPOCH = dt.date(1970, 1, 1)

Runs = list[tuple[int, int]]


def add_days(runs: Runs, days: set[int]) -> tuple[Runs, set[int], set[int]]:
    """Runs of reported days after ``days`` are added, the days that went missing by it, and those that no longer are."""
    merged: Runs = []
    for first, last in sorted(runs + [(d, d) for d in days]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    holes = lambda of: {d for (_, a), (b, _) in zip(of, of[1:]) for d in range(a + 1, b)}
    before, now = holes(runs), holes(merged)
    return merged, now - before, before - now


class ReportedDays(StatefulProcessor):
    def init(self, handle) -> None:
        self.reported = handle.getValueState("reported", "firsts array<int>, lasts array<int>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        days = {int(day) for batch in rows for day in batch["day"].unique()}
        runs = list(zip(*self.reported.get(), strict=True)) if self.reported.exists() else []
        merged, missing, filled = add_days(runs, days)
        if merged == runs:
            return
        self.reported.update(tuple(map(list, zip(*merged, strict=True))))
        at = lambda day: EPOCH + dt.timedelta(days=int(day))
        changes = [(None, None)] * (not runs or (runs[0][0], runs[-1][1]) != (merged[0][0], merged[-1][1]))
        changes += [(at(d), True) for d in missing] + [(at(d), False) for d in filled]
        span = at(merged[0][0]), at(merged[-1][1])
        if changes:
            yield pd.DataFrame([(key[0], *change, *span) for change in changes],
                               columns=["business_id", "day", "missing", "first_date", "last_date"])

    def close(self) -> None:
        pass


def start_missing_dates(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each batch's changes to the missing days below ``out_path``; a retried batch replaces its own.

    A late line fills its day; a line beyond the span extends it.
    """
    spark = lines.sparkSession
    # Days go to the state as numbers; dates would become one Python object for each line.
    days = kept(source_keys(lines)).select("business_id", F.unix_date("cut_date").alias("day"))
    changes = days.groupBy("business_id").transformWithStateInPandas(
        ReportedDays(), CHANGES, "Update", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    # Only this state store keeps state by name; the query takes the setting along when it starts.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def missing_dates_now(spark: SparkSession, out_path: str) -> DataFrame:
    """``business_id, first_date, last_date, missing_date`` after the batches written so far."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], "business_id bigint, first_date date, last_date date, missing_date date")
    changes = spark.read.schema(f"{CHANGES}, batch bigint").parquet(out_path)
    newest = Window.partitionBy("business_id", "day").orderBy(F.desc("batch"))
    now = changes.withColumn("newer", F.row_number().over(newest)).where("newer = 1")
    spans = now.where("day IS NULL").select("business_id", "first_date", "last_date")
    return now.where("missing").select("business_id", F.col("day").alias("missing_date")).join(spans, "business_id").select(
        "business_id", "first_date", "last_date", "missing_date")
