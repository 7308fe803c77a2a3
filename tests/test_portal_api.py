"""The paged API reader with a made-up portal whose answers are scripted."""

import datetime as dt
import json
import urllib.parse

import pytest

from reconspark.sources.portal_api import HttpTransport, Series, read_portal

YEARS = [Series("r", dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in (2023, 2024)]


class Scripted:
    """Answers each request for an offset with the next of its ``(status, body)`` pairs."""

    def __init__(self, answers):
        self.answers = {offset: list(given) for offset, given in answers.items()}
        self.asked = []

    def fetch(self, series, offset):
        self.asked.append(offset)
        return self.answers[offset].pop(0) if self.answers.get(offset) else (404, None)


def page(first, n):
    return 200, json.dumps([{"cutoff_date": f"day {i}", "business_code": "", "other": 1} for i in range(first, first + n)])


def read(spark, answers, **options):
    return read_portal(spark, YEARS, Scripted(answers), wait_seconds=0, **options)


def test_short_pages_and_retries_lose_and_repeat_nothing(spark):
    rows = read(spark, {
        0: [(503, None), (200, None), (200, '{"error": true}'), page(0, 3)], 3: [(200, "[{"), page(3, 1)],
        4: [page(4, 3)], 7: [(200, " [] "), page(7, 3)], 2: [page(90, 3)],
    }).collect()
    for series in YEARS:
        got = sorted((r.record_no, r.cutoff_date) for r in rows if r.period_start == series.period_start)
        assert got == [(i, f"day {i}") for i in range(7)]
    assert {(r.business_code, r.entity_kind, r.period_end.month) for r in rows} == {("", None, 12)}


def test_a_request_that_never_succeeds_fails_the_read(spark):
    with pytest.raises(Exception, match="never succeeded: r, 202[34]-01-01 to 202[34]-12-31, offset 3, 2 attempts"):
        read(spark, {0: [page(0, 3)], 3: [(500, None), (200, None), page(3, 1)]}, attempts=2).collect()


def test_values_keep_their_exact_text(spark):
    body = '[{"entity_code": 27.0, "business_code": 12345678901234567890, "entity_name": "Ñ  x ", "business_kind": null}, 7]'
    rows = read(spark, {0: [(200, body)], 2: [(200, "[]")]}).where("period_start = '2024-01-01'").orderBy("record_no").collect()
    assert rows[0][4:] == (None, None, "27.0", "Ñ  x ", None, None, "12345678901234567890", None)
    assert rows[1].record_no == 1 and set(rows[1][4:]) == {None}


def test_no_series_gives_an_empty_table(spark):
    assert read_portal(spark, [], Scripted({})).count() == 0


def test_http_requests_cover_whole_days_in_a_fixed_order(monkeypatch):
    transport = HttpTransport("https://portal.invalid/resource/", page_limit=3)
    query = urllib.parse.parse_qs(urllib.parse.urlsplit(transport.url(YEARS[1], 6)).query)
    assert query == {"$where": ["cutoff_date >= '2024-01-01T00:00:00' and cutoff_date < '2025-01-01T00:00:00'"],
                     "$order": [":id"], "$limit": ["3"], "$offset": ["6"]}

    def refuse(url, timeout):
        raise TimeoutError

    monkeypatch.setattr("urllib.request.urlopen", refuse)
    assert transport.fetch(YEARS[0], 0) == (0, None)
