"""Repair of conversations by the cheapest edits that give them a sound structure.

A sound conversation is empty, or an optional system row followed by exchanges
of a user row and an assistant row.  Every edit is a deduction: from "the rows
before this one have become a conversation in state q at this cost", and a row,
it concludes the same statement for one row more.  These statements are the
items of a weighted hypergraph.  An agenda pops them by rising cost, ties by
the letters of their edits; as no deduction makes a statement cheaper than
those it starts from, an item is final when it is popped, and so is the goal.

Spark brings the rows of a conversation together in their order.  A task reads
them in windows and hands rows on as soon as all open statements agree on their
edits, so that a long conversation is never held whole.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
WINDOW_ROWS = 256

# What a conversation may be in between two rows, and the role that comes next.
START, GREETED, ASKED, ANSWERED = range(4)
NEXT = {START: ("user", ASKED), GREETED: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}

# Costs of the edits, by the letter that stands for each; a truncated row that stays costs extra.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
# Any state can end as another one does for at most this much more: delete a system row, insert one exchange.
# A statement that is dearer than the cheapest by more than this is never part of the cheapest repair.
MOST_BEHIND = COSTS[DELETE] + 2 * COSTS[INSERT]


class Row(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edited(NamedTuple):
    """One edit: the row it was applied to (none for an insertion) and what came of it (none for a deletion)."""

    conv_id: int | None
    step: int
    edit: str
    cost: int
    turn: int | None
    fault: str | None
    old_role: str | None
    role: str | None
    text: str | None


EDITED = ("conv_id long, step long, edit string, cost int, turn long, fault string, old_role string, role string, "
          "text string")

Statements = dict[int, tuple[int, str]]  # state -> cost and edits so far


def stays(row: Row, state: int) -> Iterator[tuple[str, int]]:
    """Edits that leave ``row`` in a conversation in ``state``, with the state after it."""
    if row.fault in ("blank", "duplicate"):
        return
    role, after = NEXT[state]
    if row.role[:1] == "s" and state == START:
        yield KEEP, GREETED
    if row.role[:1] == role[0]:
        yield KEEP, after
    yield REROLE, after


def cheapest(known: Statements, rows: list[Row], last: bool) -> Statements:
    """The lightest statement for every state after ``rows``, given those before them.

    With ``last`` the goal is a sound whole conversation: the search ends when
    it is popped, and only its statement is returned.
    """
    agenda = [(cost, edits, 0, state) for state, (cost, edits) in known.items()]
    heapq.heapify(agenda)
    final: dict[tuple[int, int], tuple[int, str]] = {}
    while agenda:
        cost, edits, at, state = heapq.heappop(agenda)
        if (at, state) in final:
            continue
        final[at, state] = cost, edits
        if last and at == len(rows) and state in (START, ANSWERED):
            return {state: (cost, edits)}
        heapq.heappush(agenda, (cost + COSTS[INSERT], edits + INSERT, at, NEXT[state][1]))
        if at < len(rows):
            heapq.heappush(agenda, (cost + COSTS[DELETE], edits + DELETE, at + 1, state))
            extra = TRUNCATED_COST if rows[at].fault == "truncated" else 0
            for edit, after in stays(rows[at], state):
                heapq.heappush(agenda, (cost + COSTS[edit] + extra, edits + edit, at + 1, after))
    return {state: found for (at, state), found in final.items() if at == len(rows)}


def repaired(conv_id: int | None, rows: Iterable[Row], window: int = WINDOW_ROWS) -> Iterator[Edited]:
    """The edits of one conversation in their order."""
    rows, waiting, state, step = iter(rows), [], START, 0
    statements: Statements = {START: (0, "")}
    upcoming = list(islice(rows, window))
    while True:
        now, upcoming = upcoming, list(islice(rows, window))
        waiting += now
        statements = cheapest(statements, now, last=not upcoming)
        bound = min(cost for cost, _ in statements.values()) + MOST_BEHIND
        statements = {q: s for q, s in statements.items() if s[0] <= bound}
        agreed = os.path.commonprefix([edits for _, edits in statements.values()])
        used = 0
        for edit in agreed:
            if edit == INSERT:
                role, state = NEXT[state]
                yield Edited(conv_id, step, edit, COSTS[edit], None, None, None, role, "")
            else:
                row = waiting[used]
                used, cost, role, text = used + 1, COSTS[edit], None, row.text
                if edit != DELETE:
                    cost += TRUNCATED_COST if row.fault == "truncated" else 0
                    if edit == KEEP and row.role[:1] == "s":
                        role, state = row.role, GREETED
                    else:
                        role, state = NEXT[state]
                        role = row.role if edit == KEEP else role
                yield Edited(conv_id, step, edit, cost, row.turn, row.fault, row.role, role, text)
            step += 1
        if not upcoming:
            return
        waiting = waiting[used:]
        statements = {q: (cost, edits[len(agreed):]) for q, (cost, edits) in statements.items()}


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Row]]]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for conv_id, group in groupby(rows, itemgetter(0)):
        yield conv_id, (Row(*row[1:]) for row in group)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def _in_order(rows: DataFrame) -> DataFrame:
    """Each conversation's rows in one task in the order of their turns, with the first fault of each.

    One shuffle by conversation serves both the search for earlier equal rows
    and the order of the turns; both sorts spill to disk where they must.
    """
    rows = rows.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(said == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), "truncated"))
    return rows.withColumn("fault", fault).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _per_conversation(rows: DataFrame, result: Callable[[int | None, Iterator[Row]], Iterator[tuple]],
                      schema: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((row for conv_id, turns in _conversations(batches) for row in result(conv_id, turns)), arrow)

    return _in_order(rows).mapInArrow(apply, schema)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Every edit that the rows ``conv_id, turn, role, text`` need, in order of ``conv_id`` and ``step``.

    Rows with a ``role`` are the repaired conversation; deleted ones have none
    and keep their text for review.  A row's first fault counts: ``blank``
    (white space only), ``duplicate`` (role and text came before) or
    ``truncated`` (no sentence end).  Blank and duplicate rows are deleted.

    A null role or text counts as empty; a null turn comes first; rows of one
    turn go by role and text; rows without a ``conv_id`` form one conversation.
    Other columns are ignored, and an empty table gives an empty result.
    """
    return _per_conversation(rows, repaired, EDITED)


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def _summary(conv_id: int | None, rows: Iterator[Row]) -> Iterator[tuple]:
    count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns"), 0)
    audit, digest, lines = [], hashlib.sha256(), 0
    first = last = before = None
    for e in repaired(conv_id, rows):
        audit.append(e.edit)
        count["cost"] += e.cost
        if e.edit != INSERT:
            if e.fault:
                count[e.fault] += 1
            if before is not None and before + e.old_role[:1] not in ("su", "ua", "au"):
                count["illegal"] += 1
            before = e.old_role[:1]
            if e.turn is not None and e.turn != last:
                count["turns"] += 1
                first, last = e.turn if first is None else first, e.turn
        if e.role is not None:
            digest.update(f"{chr(10) if lines else ''}{e.role}:{e.text}".encode())
            lines += 1
    gaps = 0 if first is None else last - first + 1 - count["turns"]
    yield (conv_id, gaps, count["blank"], count["duplicate"], count["truncated"], count["illegal"], count["cost"],
           "".join(audit), digest.hexdigest())


def summarize_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation: missing turns, faults, adjacent roles out of order, and the repair.

    ``audit`` has one letter per edit (``K`` keep, ``R`` change role, ``D``
    delete, ``I`` insert); ``repaired_sha256`` is taken of the repaired rows as
    ``role:text`` lines.  Odd rows count as in :func:`repair_conversations`.
    """
    return _per_conversation(rows, _summary, SUMMARY)
