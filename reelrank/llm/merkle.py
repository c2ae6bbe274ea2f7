"""A manifest of a data set as hash trees, one for each group of rows and one over the groups.

The root changes with any row, and a row's proof shows with a few digests that
the row belongs to the root. Leaves ascend by row id within their group. Their
places come from bitmaps of the ids: each task marks the ids that it sees, the
marks of a group are merged, and the number of marks before an id is its place,
so leaves are never sorted. Leaves then fill slot arrays by place, each of which
a task reduces by several levels; the arrays' digests are the leaves of the next
round. Going back down, each array hands its part of the proofs to its slots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from reelrank.llm.tables import running_total
from reelrank.session import ship_package, written

# Ids that share a bitmap.
IDS = 4096
# Levels that a task reduces at once.
LEVELS = 6


def leaf(*values: str) -> Column:
    """The digest of a row's columns: each is its number of UTF-8 bytes, a colon and the value, or ``-`` if null."""
    text = lambda name: F.col(name).cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text(x)).cast("string"), F.lit(":"), text(x)), F.lit("-")) for x in values)), 256)


def fold(start: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; null without a proof."""
    steps = F.filter(F.split(proof, ","), lambda x: x != "")
    return F.aggregate(steps, start, lambda below, x: F.sha2(F.concat(F.split_part(x, F.lit("|"), F.lit(1)), below, F.split_part(x, F.lit("|"), F.lit(2))), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof, one after the other."""
    return F.translate(proof, "|,", "")


def _levels(slots: list[str], count: int, fan: int) -> list[list[str]]:
    """The slots and the levels above them, in a tree that has ``count`` nodes on the level of the slots."""
    levels = [slots]
    while count > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + fan]).encode()).hexdigest() for i in range(0, len(below), fan)])
        count = -(-count // fan)
    return levels


def _slots(nodes: pa.Table, size: int) -> list[str]:
    """The digests by place. Of several at one place, the smallest counts."""
    slots: dict[int, str] = {}
    for place, digest in zip(nodes["place"].to_pylist(), nodes["digest"].to_pylist()):
        slots[place % size] = min(digest, slots.get(place % size, digest))
    return [slots[i] for i in range(len(slots))]


def _path(levels: list[list[str]], slot: int, fan: int) -> str:
    """The proof of a slot: for each level, the run's digests left and right of its node."""
    steps = []
    for level in levels[:-1]:
        start = slot - slot % fan
        steps.append("".join(level[start:slot]) + "|" + "".join(level[slot + 1:start + fan]))
        slot //= fan
    return ",".join(steps)


def _rounds(nodes: DataFrame, most: int, fan: int) -> list[DataFrame]:
    """``nodes`` and the rounds above them up to one node a tree: ``tree, place, digest, count``."""
    size = fan ** LEVELS

    def reduce(slots: pa.Table) -> pa.Table:
        count = slots["count"][0].as_py()
        top = _levels(_slots(slots, size), count, fan)[-1][0]
        return pa.table({"tree": slots["tree"][:1], "place": [slots["place"][0].as_py() // size], "digest": [top], "count": [-(-count // size)]})

    rounds = [nodes]
    while most > 1 or len(rounds) == 1:
        below = rounds[-1].select("tree", "place", "digest", "count")
        above = below.groupBy("tree", F.floor(F.col("place") / size)).applyInArrow(reduce, "tree long, place long, digest string, count long")
        rounds.append(written(above, "merkle-nodes"))
        most = -(-most // size)
    return rounds


def _hand_down(kept: list[str], fan: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What gives the slots of an array their proofs, from the proof of the node above the array."""

    def hand_down(slots: pa.Table, above: pa.Table) -> pa.Table:
        levels = _levels(_slots(slots, fan ** LEVELS), slots["count"][0].as_py(), fan)
        rest, top = above["proof"][0].as_py(), above["top"][0].as_py()
        paths = [",".join(filter(None, (_path(levels, i, fan), rest))) for i in range(len(levels[0]))]
        return pa.table([*(slots[name] for name in kept), [paths[i % fan ** LEVELS] for i in slots["place"].to_pylist()], [top] * len(slots)],
                        names=[*kept, "proof", "top"])

    return hand_down


def _proofs(rounds: list[DataFrame], tops: DataFrame, fan: int) -> DataFrame:
    """The lowest nodes with ``proof`` and ``top``: ``tops`` has ``tree, place, proof, top`` of each tree's last node."""
    size = fan ** LEVELS
    for nodes in reversed(rounds[:-1]):
        kept = [name for name in nodes.columns if name not in ("digest", "count")]
        kind = ", ".join(f"{name} {nodes.schema[name].dataType.simpleString()}" for name in kept)
        tops = (nodes.groupBy("tree", F.floor(F.col("place") / size)).cogroup(tops.groupBy("tree", "place"))
                .applyInArrow(_hand_down(kept, fan), f"{kind}, proof string, top string"))
    return tops


def _places(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``place``, the number of smaller ids in their tree, from 0."""
    chunk, bit = F.shiftright("id", IDS.bit_length() - 1), F.col("id").bitwiseAND(IDS - 1)
    maps = written(leaves.groupBy("tree", chunk.alias("chunk"))
                   .agg(F.substring(F.bitmap_construct_agg(bit), 1, IDS // 8).alias("marks")), "merkle-bitmaps")
    maps = running_total(maps, F.bitmap_count("marks"), [F.col("chunk")], ("tree",))
    # Whole bytes of marks before the id, then the lower bits of its own byte.
    own = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    lower = F.bit_count(own.bitwiseAND(F.expr("shiftleft(1, int(id & 7)) - 1")))
    place = F.col("before") + F.bitmap_count(F.substring("marks", F.lit(1), (bit / 8).cast("int"))) + lower
    return leaves.withColumn("chunk", chunk).join(maps, ["tree", "chunk"]).withColumn("place", place).drop("chunk", "marks", "before")


def manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf", fan: int = 3) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``.

    While a level has several nodes, every ``fan`` consecutive ones, the last
    run perhaps fewer, become the digest of their joined digests. The last node
    of a group is its ``subroot``; the subroots, ordered by group with null
    first, give ``root`` in the same way. :func:`fold` follows a proof and
    :func:`siblings` lists its digests.

    Ids are whole numbers. Rows that share group and id have one place, where
    the smallest of their leaves counts; the others' proofs then don't lead to
    the root. Rows with a null id have no place: what is added is null, but for
    the root. No rows give no rows. Columns named like the added ones are replaced.
    """
    spark = leaves.sparkSession
    ship_package(spark)
    rows = written(leaves.drop("subroot", "root", "proof").select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("name"),
                   F.col(leaf_col).alias("digest"), F.struct("*").alias("row")), "merkle-leaves")
    placed = rows.where("id is not null")
    groups = running_total(placed.select("name").distinct(), F.lit(1), [F.col("name").asc_nulls_first()])
    groups = written(groups.select(F.col("name").alias("group"), F.col("before").alias("tree")), "merkle-groups")
    placed = written(_places(placed.join(groups, F.col("name").eqNullSafe(F.col("group"))).drop("name", "group")), "merkle-places")
    counts = written(placed.groupBy("tree").agg((F.max("place") + 1).alias("count")), "merkle-counts")
    n, most = counts.agg(F.count("*"), F.max("count")).first()

    rounds = _rounds(placed.join(counts, "tree").select("tree", "place", "digest", "count", "row"), most or 0, fan)
    subroots = rounds[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(n).cast("long").alias("count"))
    upper = _rounds(subroots, n, fan)
    root = (upper[-1].select("digest").first() or [None])[0]
    tops = upper[-1].select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("top"))
    tops = _proofs(upper, tops, fan).select(F.col("place").alias("tree"), "proof")
    tops = tops.join(rounds[-1], "tree").select("tree", F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("top"))
    found = _proofs(rounds, tops, fan).select("row", F.col("top").alias("subroot"), "proof")
    lost = rows.where("id is null").select("row", F.lit(None).cast("string").alias("subroot"), F.lit(None).cast("string").alias("proof"))
    return found.unionByName(lost).select("row.*", "subroot", F.lit(root).cast("string").alias("root"), "proof")
