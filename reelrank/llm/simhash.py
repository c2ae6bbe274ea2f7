"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in at most ``max_bits`` of them, and a component is everything that
links reach. The search works on distinct fingerprints:

* The 64 bits are cut into ``max_bits + 2`` blocks. Fingerprints within the
  radius agree in at least two blocks, so each one is dealt to a shard for
  every pair of blocks, and linked ones always meet.
* A shard's fingerprints go into BK-trees: a node's children are keyed by
  their integer Hamming distance to it, and a search with radius r at
  distance d follows only the edges d - r to d + r.
* A shard beyond ``tree_size`` is split. Its trees are then copied to a task
  for each part they are searched with, so none outgrows a task, and no link
  is lost.
* A task reports a spanning forest of the links it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from reelrank.llm.components import connected_components
from reelrank.session import ship_package, written

# Hashes held at once while a text is fingerprinted, whatever its length.
HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of one text over its word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:last], ends[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, last, HASHES_AT_ONCE):
        cut = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42)
                           for i, j in zip(starts[cut].tolist(), ends[cut].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a long: ASCII letters lower-cased, words split at ASCII white space."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(text, shingle_words) for text in texts], dtype="int64")

    return of_batch(text)


class BKTree:
    """Fingerprints by Hamming distance: each node is ``(value, {distance: child})``."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (value ^ node[0]).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All stored values that differ from ``value`` in at most ``radius`` bits."""
        left = [self.root] if self.root else []
        while left:
            stored, children = left.pop()
            distance = (value ^ stored).bit_count()
            if distance <= radius:
                yield stored
            for edge, child in children.items():
                if distance - radius <= edge <= distance + radius:
                    left.append(child)


def spanning_links(tree_side: list[int], search_side: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what the radius connects, one fewer than the values of each connected set.

    With an empty ``search_side`` the tree's values are searched among themselves.
    """
    tree, parent, links = BKTree(), {}, []

    def top(value: int) -> int:
        while (up := parent.get(value, value)) != value:
            parent[value] = parent.get(up, up)
            value = up
        return value

    def link(value: int) -> None:
        for other in tree.within(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                links.append((value, other))

    for value in tree_side:
        if not search_side:
            link(value)
        tree.add(value)
    for value in search_side:
        link(value)
    return links


def fingerprint_links(prints: DataFrame, max_bits: int, tree_size: int = 4096) -> DataFrame:
    """Links ``(a, b)`` between the distinct longs of ``print`` that connect all within ``max_bits`` bits."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [F.shiftrightunsigned("print", low).bitwiseAND((1 << (high - low)) - 1)
              for low, high in zip(cuts, cuts[1:])]
    shards = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(n).alias("pair"), blocks[i].alias("left"), blocks[j].alias("right"))
        for n, (i, j) in enumerate(combinations(range(len(blocks)), 2))])).alias("shard"))
    parts = (shards.groupBy("shard").count().where("count > 1")
             .select("shard", F.ceil(F.col("count") / tree_size).cast("int").alias("parts")))
    dealt = (shards.join(parts, "shard")
             .withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .groupBy("shard", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .agg(F.collect_list(F.when(F.col("part") == F.least("part", "other"), F.col("print"))).alias("trees"),
                  F.collect_list(F.when(F.col("part") > F.least("part", "other"), F.col("print"))).alias("searches")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Unsigned, so that the bits of a difference can be counted.
            links = [link for left, right in zip(batch["trees"], batch["searches"])
                     for link in spanning_links(left.view("u8").tolist(), right.view("u8").tolist(), max_bits)]
            yield pd.DataFrame(np.array(links, "u8").reshape(-1, 2).view("i8"), columns=["a", "b"])

    # A part searched with an empty other part has nothing new: it is searched on its own.
    useful = dealt.where("low = high or size(trees) > 0 and size(searches) > 0").select("trees", "searches")
    return useful.mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every document; the component is its smallest document id.

    Null and empty texts have no words and fingerprint zero, which is linked
    like any other. Repeated rows are each returned. A null id is returned with
    its component, whose id is null only if no member has one. No documents
    give no rows; further columns are ignored.
    """
    ship_package(docs.sparkSession)
    prints = written(docs.select(F.col(id_col).alias("id"),
                                 fingerprint(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    reached = connected_components(fingerprint_links(prints.select("print").distinct(), max_bits))
    first = (prints.groupBy("print").agg(F.min("id").alias("first"))
             .join(reached.withColumnRenamed("node", "print"), "print", "left")
             .withColumn("component", F.coalesce("component", "print")))
    lowest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = first.join(lowest, "component").select("print", "component_id")
    return (prints.join(labels, "print")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
