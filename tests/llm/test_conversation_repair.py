"""Conversations here are made up for the tests."""

import hashlib
import random
import re

from reconspark.llm.conversation_repair import Row, repair_conversations, repaired, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def by_trying_all(rows: list[Row]) -> tuple[int, str]:
    """The cheapest edits found by writing out every sequence of edits with up to three insertions."""
    best = (10**9, "")

    def go(at, roles, cost, edits, inserted):
        nonlocal best
        if (cost, edits) > best and cost >= best[0]:
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        if inserted < 3:
            for r in "ua":
                go(at, roles + r, cost + 5, edits + "I", inserted + 1)
        if at < len(rows):
            row = rows[at]
            go(at + 1, roles, cost + 2, edits + "D", inserted)
            if row.fault not in ("blank", "duplicate"):
                extra = 5 if row.fault == "truncated" else 0
                go(at + 1, roles + (row.role[:1] or "?"), cost + extra, edits + "K", inserted)
                for r in "ua":
                    go(at + 1, roles + r, cost + 1 + extra, edits + "R", inserted)

    go(0, "", 0, "", 0)
    return best


def made_up_rows(r, n):
    return [Row(i, r.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]), f"t{i}",
                r.choice([None] * 5 + ["blank", "duplicate", "truncated"])) for i in range(n)]


def test_cheapest_edits_equal_trying_all():
    r = random.Random(3)
    for _ in range(400):
        rows = made_up_rows(r, r.randint(0, 5))
        edits = list(repaired(1, rows))
        assert (sum(e.cost for e in edits), "".join(e.edit for e in edits)) == by_trying_all(rows)
        roles = "".join(e.role[:1] for e in edits if e.role is not None)
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_windows_do_not_change_the_edits():
    r = random.Random(4)
    for n in (1, 7, 8, 9, 60, 200):
        rows = made_up_rows(r, n)
        whole = list(repaired(1, rows, window=10**6))
        assert all(list(repaired(1, rows, window=w)) == whole for w in (1, 2, 8, 37))


def test_long_conversation_is_handed_on_while_it_is_read():
    read = 0

    def rows():
        nonlocal read
        for read in range(100_000):
            yield Row(read, ("user", "assistant")[read % 2], "Fine.", None)

    edits = repaired(1, rows(), window=64)
    assert next(edits).edit == "K" and read < 200
    assert sum(e.cost for e in edits) == 0 and read == 99_999


def test_faults_and_repair_of_a_conversation(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 2, "assistant", " \n"),
            (1, 4, "assistant", "Hello."), (1, 5, "user", "Why"), (2, 3, "user", "Alone."), (3, 0, "user", "A."),
            (3, 1, "user", "B."), (3, None, "assistant", "First?")]
    found = {r.conv_id: r for r in summarize_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1][1:8] == (1, 1, 1, 1, 2, 6, "KKDDKD")
    assert found[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi!\nassistant:Hello.").hexdigest()
    assert found[2][1:8] == (0, 0, 0, 0, 0, 2, "D")
    assert found[3][1:8] == (0, 0, 0, 0, 1, 3, "DKR")


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 1, "user", "x."), (1, 0, None, "No role."), (1, 0, "", ""),
            (1, 0, None, "No role."), (2, 0, "user", "long. " * 100_000), (2, 1, "assistant", "ok.")]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' AS fault", "'clash' AS edit", "1 AS step")
    edits = repair_conversations(table).collect()
    assert len(edits) == 7 and {e.edit for e in edits if e.conv_id == 2} == {"K"}
    assert {e.fault for e in edits if e.conv_id == 1} == {None, "blank", "duplicate"}
    assert repair_conversations(table.limit(0)).count() == summarize_repairs(table.limit(0)).count() == 0
