"""Sharding of linked documents into equal parts that keep linked documents together.

Documents that share a link key (here: equal texts) should land in one shard,
as compression, deduplication and sampling within a shard gain from it, while
all shards hold the same number of rows.  How groups fit into shards depends on
their sizes only, and there are few different sizes, so the driver plans how
many groups of each size a shard takes, largest first.  Groups larger than a
shard get their places before all others.  Groups are then numbered within
their size, and the number says which shard of the plan a group goes to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconspark.llm.staging import small_table, staged

SHARDS = 16
# Ranges of rows that are numbered on their own; a bound on the table of their sizes, not on rows.
RANGES = 4096
# Parts by which the documents of one group are joined to its shard.
PARTS = 16


def _evenly(size: int, count: int, room: list[int]) -> list[int]:
    """How many of ``count`` groups each shard takes so that the room left is as even as possible."""
    low, high = 0, max(room)  # the least room left at which the groups taken are not more than there are
    while low < high:
        level = (low + high) // 2
        if sum(max(0, r - level) // size for r in room) > count:
            low = level + 1
        else:
            high = level
    taken = [max(0, r - low) // size for r in room]
    for _ in range(min(count - sum(taken), len(room))):
        most = max(range(len(room)), key=lambda s: room[s] - taken[s] * size)
        if room[most] - taken[most] * size >= size:
            taken[most] += 1
    return taken


def _in_turn(size: int, count: int, room: list[int]) -> list[int]:
    """How many of ``count`` groups each shard takes when shards are filled one after the other."""
    taken = []
    for r in room:
        taken.append(min(count - sum(taken), r // size))
    return taken


def plan(sizes: dict[int, int], shards: int = SHARDS) -> tuple[dict[int, list[int]], list[int]]:
    """For each group size, how many of the groups each shard takes; and each shard's places for loose rows.

    ``sizes`` has the number of groups of each size.  Groups that the plan
    leaves out are loose: those larger than a shard, and fewer than ``shards``
    others, when no shard has room for one more of them.
    """
    total = sum(size * count for size, count in sizes.items())
    full = [total // shards + (s < total % shards) for s in range(shards)]
    large, room = sum(size * count for size, count in sizes.items() if size > full[0]), []
    for places in full:
        room.append(places - min(places, large))
        large -= places - room[-1]
    best = None
    for choose in (_evenly, _in_turn):
        left, taken = list(room), {}
        for size in sorted((x for x in sizes if x <= full[0]), reverse=True):
            taken[size] = choose(size, sizes[size], left)
            left = [r - n * size for r, n in zip(left, taken[size])]
        if best is None or sum(left) < sum(best[1]):
            best = taken, left
    taken, left = best
    return taken, [places - r + rest for places, r, rest in zip(full, room, left)]


def numbered(rows: DataFrame, kind: str, ranges: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``place``, which counts from 0 without gaps within each ``kind``.

    Rows are numbered within ``ranges`` of a kind and the ranges' sizes are
    added up, so no task has to hold a whole kind.
    """
    before = Window.partitionBy(kind).orderBy(*ranges).rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(
        rows.groupBy(kind, *ranges).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"), "shard-ranges")
    within = Window.partitionBy(kind, *ranges).orderBy(*order)
    return (rows.join(F.broadcast(starts), [kind, *ranges])
            .withColumn("place", F.col("_before") + F.row_number().over(within) - 1).drop("_before"))


def _sums(counts: list[int]) -> list[int]:
    return [sum(counts[:i + 1]) for i in range(len(counts))]


def _passed(place: Column, ends: list[Column]) -> Column:
    """How many of the rising ``ends`` a place has reached: the part it is in."""
    return F.size(F.filter(F.array(*ends), lambda end: end <= place))


def shard_groups(groups: DataFrame, shards: int = SHARDS) -> tuple[DataFrame, list[int]]:
    """``groups`` (``link, n``: a group and its number of rows) with ``label``, and the places for loose rows.

    The label is the shard of the whole group, or ``shards`` for a loose one.
    """
    sizes = {r["n"]: r["groups"] for r in groups.groupBy("n").agg(F.count(F.lit(1)).alias("groups")).collect()}
    taken, loose = plan(sizes, shards)
    ends = [_sums(taken.get(size, [0] * shards)) for size in sizes] or [[0] * shards]
    columns = [f"_end{s}" for s in range(shards)]
    plans = small_table(groups.sparkSession, n=list(sizes) or [0], **dict(zip(columns, map(list, zip(*ends)))))
    placed = numbered(groups.withColumn("_range", F.pmod("link", F.lit(RANGES // shards))), "n", ["_range"], ["link"])
    return (placed.join(F.broadcast(plans.withColumn("n", F.col("n").cast("long")).drop("id")), "n")
            .withColumn("label", _passed(F.col("place"), [F.col(c) for c in columns]))
            .drop("_range", "place", *columns)), loose


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                    link: Column | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; row counts of shards differ by one at most.

    Rows are linked when ``link`` is equal, by default their text; a null text
    counts as empty, and has size 1 like the empty one.  Repeated rows are rows
    of their own.  Slots count from 0 without gaps within a shard.  A group
    larger than a shard is spread over neighbouring shards.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    linked = staged(
        docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"),
                    (F.xxhash64(text) if link is None else F.xxhash64(link)).alias("link"))
        .withColumn("deal", F.pmod(F.hash("doc_id", "link"), F.lit(PARTS))),
        "shard-links")
    groups = staged(linked.groupBy("link").agg(
        F.count(F.lit(1)).alias("n"), F.bit_or(F.expr("shiftleft(1, deal)")).alias("deals")), "shard-groups")
    labels, loose = shard_groups(groups, shards)
    labels = labels.select("link", "label", F.col("n").alias("group_size"), F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda d: F.getbit("deals", d) == 1)).alias("deal"))
    total = max(linked.count(), 1)
    # A group above the size of a range is split into that many more.
    part = F.when(F.col("group_size") * RANGES > total, F.pmod(
        F.xxhash64("doc_id", "size"), F.ceil(F.col("group_size") * RANGES / F.lit(total)))).otherwise(0)
    labelled = staged(
        linked.join(labels, ["link", "deal"])
        # The rows of a loose group follow each other, so that it takes few shards.
        .withColumn("_range", F.when(F.col("label") == shards, F.col("link")).otherwise(F.pmod("link", F.lit(RANGES // shards))))
        .withColumn("_part", part),
        "shard-labels")
    rows = numbered(labelled, "label", ["_range", "_part"], ["link", "doc_id"])
    # Loose rows take the places behind the whole groups of each shard, shard after shard.
    whole = [total // shards + (s < total % shards) - n for s, n in enumerate(loose)]
    shift = [w - end + n for w, end, n in zip(whole, _sums(loose), loose)]
    is_loose = F.col("label") == shards
    shard = F.when(is_loose, _passed(F.col("place"), [F.lit(end) for end in _sums(loose)])).otherwise(F.col("label"))
    return rows.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("place") + F.when(is_loose, F.get(F.array(*map(F.lit, shift)), F.col("shard"))).otherwise(0)).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, with equal texts together."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
