"""Findings over many runs against a recount of every run from made-up rows."""

import datetime as dt
import random
from collections import Counter

from reconspark.operators.reconcile import corrections
from reconspark.operators.run_series import finding_trend, in_series, open_disagreements
from reconspark.plans.validation import Run

DAY = dt.timedelta(days=1)
START = dt.date(2024, 1, 1)
SOURCE = "cut_date date, business_id bigint, loaded_at timestamp_ntz"


def made_up_sides(r):
    source, published = [], []
    for _ in range(400):
        day, business = START + r.randint(-3, 40) * DAY, r.randint(1, 6)
        loaded = dt.datetime.combine(day, dt.time(r.randint(0, 23))) + r.choice([0, 1, 1, 3, 20, 90]) * DAY
        source.append((day if r.random() > 0.02 else None, business if r.random() > 0.02 else None, loaded))
        if r.random() < 0.9:
            published.append((day, business))
    return source, published + [(START + r.randint(0, 40) * DAY, r.randint(1, 8)) for _ in range(20)]


def by_recounting(source, published, runs):
    figures, flagged = {}, []
    for run in runs:
        judged = lambda d: d is not None and run.history_start <= d <= run.settled_end
        s = Counter((d, b) for d, b, at in source if judged(d) and b is not None and at.date() < run.run_date)
        p = Counter((d, b) for d, b in published if judged(d))
        gaps = [first + i * DAY for b in {b for _, b in s} for days in [[d for d, x in s if x == b]]
                for first in [min(days)] for i in range((max(days) - first).days) if first + i * DAY not in days]
        figures |= {(run.run_date, f): n for f, n in {
            "missing_in_published": sum(n for k, n in s.items() if k not in p),
            "missing_in_source": sum(n for k, n in p.items() if k not in s),
            "mismatch_rows_source": sum(n for k, n in s.items() if p.get(k, n) != n),
            "mismatch_rows_published": sum(n for k, n in p.items() if s.get(k, n) != n),
            "gaps_total": len(gaps), "gaps_since": sum(d >= run.gap_since for d in gaps)}.items()}
        flagged.append({k: s[k] - p[k] for k in s.keys() | p.keys() if s[k] != p[k]})
    still_open = {}
    for key, difference in flagged[-1].items():
        n = next((i for i, f in enumerate(reversed(flagged)) if key not in f), len(flagged))
        still_open[key] = (difference, runs[-n].run_date, n)
    return figures, still_open


def check(spark, runs, seed):
    source, published = made_up_sides(random.Random(seed))
    sides = spark.createDataFrame(source, SOURCE), spark.createDataFrame(published, "cut_date date, business_id bigint")
    figures, still_open = by_recounting(source, published, runs)
    found = finding_trend(*sides, runs).collect()
    assert {(r.run_date, r.finding): r.n_rows for r in found} == figures
    before = {b.run_date: a.run_date for a, b in zip(runs, runs[1:])}
    assert all(r.change == (figures[r.run_date, r.finding] - figures[before[r.run_date], r.finding]
                            if r.run_date in before else None) for r in found)
    assert {(r.cut_date, r.business_id): (r.difference, r.open_since, r.n_runs)
            for r in open_disagreements(*sides, runs).collect()} == still_open


def test_regular_runs_equal_a_recount(spark):
    runs = [Run(i, START + i * DAY, START, START + (i - 2) * DAY, START + 9 * DAY) for i in range(2, 45)]
    assert len(in_series(runs)) == 1
    check(spark, runs, 1)


def test_runs_that_settle_fewer_days_or_start_elsewhere_equal_a_recount(spark):
    r = random.Random(2)
    runs = [Run(i, START + i * DAY, START + (5 * DAY if i > 24 else 0 * DAY), START + (i - r.choice([1, 2, 6])) * DAY,
                START + (15 if i < 20 else 3) * DAY) for i in range(8, 30, 2)]
    assert len(in_series(runs)) > 3
    check(spark, runs, 3)


def test_no_runs_and_no_rows(spark):
    sides = spark.createDataFrame([], SOURCE), spark.createDataFrame([], "cut_date date, business_id bigint")
    assert finding_trend(*sides, []).count() == open_disagreements(*sides, []).count() == 0
    runs = [Run(1, START + 5 * DAY, START, START + 3 * DAY, START), Run(2, START + 6 * DAY, START + 9 * DAY, START, START)]
    assert [r.n_rows for r in finding_trend(*sides, runs).collect()] == [0] * 12


def test_corrected_rows_are_exactly_the_source(spark):
    r = random.Random(4)
    schema = ("cut_date date, business_id bigint, entity_type int, entity_code int, business_type int, "
              "business_subtype int, participation_type int")
    rows = [[(START + r.randint(0, 2) * DAY, r.randint(1, 3), 5, r.choice([None, 1]), 1, None, r.randint(1, 2))
             for _ in range(n)] for n in (120, 90)]
    source, published = (Counter(side) for side in rows)
    for c in corrections(*(spark.createDataFrame(side, schema) for side in rows)).collect():
        published[tuple(c[1:8])] += c.n_copies if c.action == "add" else -c.n_copies
    assert +published == source and min(published.values()) >= 0
