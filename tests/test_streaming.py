"""Streaming jobs: restarts from the checkpoint and arrival order do not change results."""

import datetime as dt
import os
import random

import pandas as pd

from reconspark.operators.completeness import missing_dates
from reconspark.streaming import gaps, running

SCHEMA = ("cut_date timestamp_ntz, entity_type int, entity_code int, business_type int, business_type_name string, "
          "business_subtype int, state int, closed int, valid_until string, business_id bigint, "
          "participation_type int, loaded_at timestamp_ntz")


def _line(day, business, loaded):
    return (dt.datetime.combine(day, dt.time()), 5, 1, 1, "x", 1, 1, 0, "", business, 1, loaded)


def _batches():
    t = dt.datetime(2024, 2, 1)
    first = [_line(dt.date(2024, 1, 1), 1, t), _line(dt.date(2024, 1, 5), 1, t), _line(dt.date(2024, 1, 2), 2, t),
             _line(dt.date(2024, 1, 2), 2, t), (None, 5, 1, 1, "x", 1, 1, 0, "", 3, 1, t)]
    second = [_line(dt.date(2024, 1, 3), 1, t + dt.timedelta(days=9)), _line(dt.date(2024, 1, 9), 2, t)]
    third = [_line(dt.date(2024, 1, 8), 1, t + dt.timedelta(days=30)), _line(dt.date(2024, 1, 2), 1, t)]
    return [first, second, third]


def _run(spark, folder, batches, stop_after=None):
    """Feed batches as files; optionally stop (and later restart) the query between files."""
    lines = os.path.join(folder, "lines")
    out, cp = os.path.join(folder, "out"), os.path.join(folder, "checkpoint")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(lines)
        if stop_after is not None and i == stop_after:
            stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(lines)
            running.start_daily_counts(stream, out, cp).awaitTermination()
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(lines)
    running.start_daily_counts(stream, out, cp).awaitTermination()
    return sorted(tuple(r) for r in running.daily_counts(spark, out).collect())


def test_restart_and_order_give_batch_result(spark, scratch):
    batches = _batches()
    straight = _run(spark, os.path.join(scratch, "a"), batches)
    restarted = _run(spark, os.path.join(scratch, "b"), batches, stop_after=0)
    reordered = _run(spark, os.path.join(scratch, "c"), [batches[2], batches[0], batches[1]])
    assert straight == restarted == reordered
    by_day = {r[0]: r for r in straight}
    assert by_day[dt.date(2024, 1, 2)][1:3] == (3, 2)
    assert sum(r[1] for r in straight) == 8


def test_streamed_missing_days_fill_with_late_lines(spark, scratch):
    lines = os.path.join(scratch, "lines")
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    rows = []
    # The query stops after every batch and goes on from its checkpoint.
    for b in [*_batches(), _batches()[0]]:
        rows += b
        spark.createDataFrame(b, SCHEMA).coalesce(1).write.mode("append").parquet(lines)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(lines)
        gaps.start_missing_dates(stream, out, cp).awaitTermination()
        got = sorted(tuple(r) for r in gaps.missing_dates_now(spark, out).collect())
        batch = spark.createDataFrame(rows, SCHEMA).selectExpr("to_date(cut_date) AS cut_date", "business_id")
        want = sorted(tuple(r) for r in missing_dates(batch).select(
            "business_id", "first_date", "last_date", "missing_date").collect())
        assert got == want
    assert (1, dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 3)) not in got
    # Each batch wrote what it changed only: batch 2 two new holes, a filled one and a longer span,
    # and the last one, with known lines, nothing.
    written = {r.batch: r["count"] for r in spark.read.parquet(out).groupBy("batch").count().collect()}
    assert written == {0: 5, 1: 8, 2: 4}


def test_adding_days_one_by_one_equals_all_at_once():
    r = random.Random(1)
    for _ in range(200):
        days = [r.randint(0, 30) for _ in range(r.randint(1, 20))]
        runs, missing = [], set()
        for day in days:
            runs, gone, filled = gaps.add_days(runs, {day})
            assert not gone & missing and filled <= missing
            missing = missing - filled | gone
        assert missing == set(range(min(days), max(days))) - set(days)
        assert runs == gaps.add_days([], set(days))[0]


def test_a_batch_writes_its_own_keys_only(spark, scratch):
    _run(spark, scratch, _batches())
    written = spark.read.parquet(os.path.join(scratch, "out")).groupBy("batch").count().collect()
    assert sorted(r["count"] for r in written) == [2, 2, 3]


def test_streamed_sides_are_counted_once_per_page(spark, scratch):
    lines, pages = os.path.join(scratch, "lines"), os.path.join(scratch, "pages")
    for b in _batches():
        spark.createDataFrame(b, SCHEMA).coalesce(1).write.mode("append").parquet(lines)
    record = '{"cutoff_date": "2024-01-02T00:00:00", "entity_kind": "5", "business_code": "%s"}'
    page = lambda offset, status, *businesses: (
        "r", dt.date(2024, 1, 1), offset, status, f"[{','.join(record % b for b in businesses)}]")
    schema = "resource_id string, period_start date, page_offset long, http_status int, body string"
    for rows in ([page(0, 500, 1), page(0, 200, 2, 2)], [page(0, 200, 2, 2), page(1, 200, 1, 2)], [page(2, 200)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(pages)
    stream = lambda kind, path: spark.readStream.schema(kind).option("maxFilesPerTrigger", 1).parquet(path)
    out = os.path.join(scratch, "out")
    running.start_reconcile_counts(stream(SCHEMA, lines), stream(schema, pages), out,
                                   os.path.join(scratch, "checkpoint")).awaitTermination()
    got = {(r.cut_date.day, r.business_id): (r.n_source, r.n_published, r.status)
           for r in running.reconcile_counts(spark, out).collect()}
    assert got[2, 2] == (2, 3, "count_mismatch") and got[2, 1] == (1, 1, "match")
    assert got[9, 2] == (1, 0, "missing_in_published") and len(got) == 7
    # Each batch wrote its own keys only, not all keys so far.
    assert spark.read.parquet(out).groupBy("cut_date", "business_id").count().where("count > 2").count() == 0


def test_ingested_pages_are_parsed_once_and_written_once(spark, scratch, monkeypatch):
    # Made-up responses: a failure, repeats, a short page, the end, and bodies without usable records.
    page = lambda offset, status, body, resource="r": (resource, dt.date(2024, 1, 1), offset, status, body)
    record = '{"business_code": "%s", "entity_kind": 5, "other": 1}'
    batches = [
        [page(0, 500, None), page(0, 200, f"[{record % 1}, {record % ''}]"), page(None, 200, f"[{record % 9}]", None)],
        [page(0, 200, f"[{record % 7}]"), page(2, 200, f" [{record % 3}]"), page(3, 200, "[]"), page(None, 200, "[]", None)],
        [page(0, 200, None, "odd"), page(1, 200, '{"error": true}', "odd"), page(2, 200, "[{", "odd"), page(3, 200, "[7]", "odd")],
    ]
    schema = "resource_id string, period_start date, page_offset long, http_status int, body string"
    pages, out = os.path.join(scratch, "pages"), os.path.join(scratch, "out")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(pages)
    kept, page_records = [], running.page_records
    monkeypatch.setattr(running, "page_records", lambda batch, *a, **kw: kept.append(batch.columns) or page_records(batch, *a, **kw))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(pages)
    running.start_page_ingest(stream, out, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert len(kept) == 3 and not any("body" in columns for columns in kept)
    records = spark.read.parquet(f"{out}/records").where("resource_id = 'r' OR resource_id IS NULL").collect()
    assert sorted((r.page_offset or 0, r.position, r.business_code, r.entity_kind, r.entity_name) for r in records) == [
        (0, 0, "1", "5", None), (0, 0, "9", "5", None), (0, 1, "", "5", None), (2, 0, "3", "5", None)]
    odd = {r.page_offset: (r.array_size, r.n_records) for r in spark.read.parquet(f"{out}/pages").where("resource_id = 'odd'").collect()}
    assert odd.keys() == {0, 1, 2, 3} and odd[0] == odd[1] == (None, 0)
    totals = {r.resource_id: r[2:] for r in running.page_ingest_totals(spark, out).collect()}
    assert totals["r"] == (3, 3, True) and totals[None] == (0, 1, False)


def test_days_reach_the_state_as_numbers():
    class Value:
        runs = None

        def getValueState(self, name, schema):
            return self

        def exists(self):
            return self.runs is not None

        def update(self, runs):
            self.runs = runs

    state, processor = Value(), gaps.ReportedDays()
    processor.init(state)
    changes = pd.concat(processor.handleInputRows((7,), iter([pd.DataFrame({"day": [0, 2, 2, 3]})]), None))
    assert state.runs == ([0, 2], [0, 3])
    assert changes["day"].tolist() == [None, dt.date(1970, 1, 2)]
