"""Sources and sinks: delimited folders, finding files, staging, backfill restarts, paging failures."""

import datetime as dt
import os

import pytest
from reconspark.operators import paging


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _responses(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, resource_id string, period_start date, period_end date, page_offset bigint, "
              "page_limit int, fetched_at timestamp_ntz, http_status int, body string")


def _rec(n):
    return "[" + ",".join('{"cutoff_date":"2024-01-0%d","business_code":"1"}' % (1 + i % 5) for i in range(n)) + "]"


def test_paging_follows_records_received(spark):
    ps, pe, t = dt.date(2024, 1, 1), dt.date(2024, 12, 31), dt.datetime(2026, 12, 2)
    rows = [(1, "r", ps, pe, 0, 3, t, 200, _rec(3)), (2, "r", ps, pe, 3, 3, t, 500, None),
            (3, "r", ps, pe, 3, 3, t + dt.timedelta(seconds=1), 200, _rec(2)),
            (4, "r", ps, pe, 5, 3, t, 200, _rec(1)), (5, "r", ps, pe, 6, 3, t, 200, "[]")]
    # A repeated page and one at an offset that is never asked for, which differs, change nothing.
    strays = [(6, "r", ps, pe, 2, 3, t, 200, _rec(3)), (7, "r", ps, pe, 0, 3, t + dt.timedelta(hours=1), 200, _rec(3)),
              (8, "r", ps, pe, 7, 3, t, 500, None)]
    for given in (rows, rows + strays):
        responses = _responses(spark, given)
        chain = paging.require_all_read(responses)
        pages = paging.fetched_pages(responses, chain)
        assert sorted((r.page_offset, r.page_id) for r in pages.collect()) == [(0, 1), (3, 3), (5, 4), (6, 5)]
        summary = paging.fetch_summary(chain).collect()[0]
        assert (summary.n_pages, summary.n_records) == (3, 6)


def test_paging_fails_when_a_page_never_succeeds(spark):
    ps, pe, t = dt.date(2024, 1, 1), dt.date(2024, 12, 31), dt.datetime(2026, 12, 2)
    rows = [(1, "r", ps, pe, 0, 3, t, 200, _rec(3)), (2, "r", ps, pe, 3, 3, t, 503, None),
            (3, "r", ps, pe, 3, 3, t, 429, None)]
    with pytest.raises(RuntimeError, match="never succeeded for r 2024-01-01 at offset 3"):
        paging.require_all_read(_responses(spark, rows))


def test_rejected_rows_keep_their_original_values(spark, odd, scratch):
    from reconspark.jobs.reconciliation import reject_null_keys

    counted = sum(r.n_rows for r in reject_null_keys(spark, odd, f"{scratch}/quarantine").collect())
    sides = [spark.read.parquet(f"{scratch}/quarantine/{side}") for side in ("source", "published")]
    assert sum(s.count() for s in sides) == counted
    assert sides[0].filter("business_id > 4294967295").count() > 0
