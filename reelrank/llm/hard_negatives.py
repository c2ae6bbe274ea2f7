"""Hard negatives for contrastive training: other labels' rows that score nearly as high as an anchor's positives.

Anchors of a block form a spanning tree of short edges. For a candidate c, an
anchor's score differs from its parent's by at most the length of their edge
times the norm of c. Going down the tree, a candidate is scored again only
where this interval meets a window of scores that still matters; elsewhere the
wider interval is handed on to the children. A task streams its candidates
past one block of anchors and keeps the best rows of each window, so memory
follows neither the number of candidates nor that of anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from reelrank.llm.tables import shuffle_partitions
from reelrank.session import ship_package, written

# Anchors of a block, candidates scored together, and the most candidates of a task.
ANCHORS_AT_ONCE = 1024
CANDIDATES_AT_ONCE = 4096
CANDIDATES_A_TASK = 1 << 20
# The fewest candidates that are worth a task of their own.
WORTH_A_TASK = 2048
ANY = 2**62


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """A minimum spanning tree as ``(row, parent, length of the edge)``, parents first; the first row has parent -1."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    near, parent, tree = np.full(len(vectors), np.inf), np.full(len(vectors), -1), []
    waiting = np.ones(len(vectors), bool)
    for _ in range(len(vectors)):
        row = int(np.argmin(np.where(waiting, near, np.inf))) if tree else 0
        tree.append((row, int(parent[row]), math.sqrt(near[row]) if tree else 0.0))
        waiting[row] = False
        squared = np.maximum(squares + squares[row] - 2 * (vectors @ vectors[row]), 0)
        closer = waiting & (squared < near)
        near[closer], parent[closer] = squared[closer], row
    return tree


def _matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of whole numbers as rows; shorter lists end in zeros, longer ones are cut to ``width``."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    full = np.zeros((len(lists), max(int(lengths.max(initial=0)), width or 0)), np.int64)
    full[np.arange(full.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return full[:, :width]


class Anchors:
    """A block of anchors, each with windows of scores and the best rows found in them."""

    def __init__(self, rows: pa.Table, same_label: bool, k: int) -> None:
        rows = rows.combine_chunks()
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _matrix(rows["weights"].combine_chunks())
        self.norms = np.linalg.norm(self.vectors.astype(float), axis=1)
        self.tree = spanning_tree(self.vectors.astype(float))
        self.lows, self.highs = ([np.array(x, np.int64) for x in rows[name].to_pylist()] for name in ("lows", "highs"))
        self.same_label, self.k = same_label, k
        none = np.zeros(0, np.int64)
        self.best = [[(none, none)] * len(x) for x in self.lows]
        self.rescored = 0

    def scan(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take the candidates that belong to the best of a window."""
        top = float(np.abs(vectors).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * vectors.shape[1]
        kind = float if top < 2**53 else np.int64  # both are exact here; matrix products of floats are faster
        norms, vectors, anchors = np.linalg.norm(vectors.astype(float), axis=1), vectors.astype(kind), self.vectors.astype(kind)
        low, high = np.empty((2, len(self.ids), len(ids)))
        for row, parent, length in self.tree:
            widest = self.norms[row] * norms
            low[row], high[row] = -widest, widest
            if parent >= 0:
                np.maximum(low[row], low[parent] - length * norms, out=low[row])
                np.minimum(high[row], high[parent] + length * norms, out=high[row])
            if not len(self.lows[row]):
                continue
            # Room for rounding, so that an interval never misses the true score.
            room = 1 + 1e-12 * widest
            allowed = ((labels == self.labels[row]) == self.same_label) & (ids != self.ids[row])
            near = np.flatnonzero(allowed & (high[row] + room >= self.lows[row].min()) & (low[row] - room <= self.highs[row].max()))
            scores = vectors[near] @ anchors[row]
            low[row, near] = high[row, near] = scores
            self.rescored += len(near)
            self.keep(row, ids[near], scores.astype(np.int64))

    def keep(self, row: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for slot, (low, high) in enumerate(zip(self.lows[row], self.highs[row])):
            inside = (scores >= low) & (scores <= high)
            if not inside.any():
                continue
            found = np.append(self.best[row][slot][0], scores[inside])
            names = np.append(self.best[row][slot][1], ids[inside])
            if len(found) > self.k:
                likely = found >= np.partition(found, len(found) - self.k)[len(found) - self.k]
                found, names = found[likely], names[likely]
            order = np.lexsort((names, -found))[:self.k]
            self.best[row][slot] = found[order], names[order]
            if len(order) == self.k:
                self.lows[row][slot] = found[order[-1]]

    def found(self) -> Iterator[pa.RecordBatch]:
        for anchor, slots in zip(self.ids.tolist(), self.best):
            for slot, (scores, ids) in enumerate(slots):
                if len(ids):
                    yield pa.record_batch([[anchor] * len(ids), pa.array([slot] * len(ids), pa.int32()), ids, scores], names=["anchor_id", "slot", "id", "score"])


def best_in_windows(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor's windows: ``anchor_id, slot, rank, id, score``.

    ``rows`` has ``id, label, weights``, and ``anchors`` also ``lows`` and
    ``highs``, the ends of its windows. Rows have the anchor's label or
    another one. Equal scores go to the smaller id.
    """
    spark = rows.sparkSession
    n, asking = rows.count(), anchors.count()
    blocks = max(1, math.ceil(asking / ANCHORS_AT_ONCE))
    parts = max(1, math.ceil(n / CANDIDATES_A_TASK), min(math.ceil(n / WORTH_A_TASK), shuffle_partitions(spark) // blocks))
    block, part = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    none = F.array().cast("array<long>")
    asks = anchors.select("id", "label", "weights", "lows", "highs", F.lit(0).alias("turn"), block.alias("block"), every(parts).alias("part"))
    taken = rows.select("id", "label", "weights", none.alias("lows"), none.alias("highs"), F.lit(1).alias("turn"), part.alias("part"), every(blocks).alias("block"))
    # A task gets one block of anchors, which come first, and one part of the candidates.
    dealt = (asks.unionByName(taken).repartitionById(blocks * parts, (F.col("block") * parts + F.col("part")).cast("int"))
             .sortWithinPartitions("turn"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asks, anchors = [], None
        for batch in batches:
            first = int(np.searchsorted(batch["turn"].to_numpy(), 1))
            if first:
                asks.append(batch.slice(0, first))
            if first == len(batch) or not asks and not anchors:
                continue
            if not anchors:
                anchors, asks = Anchors(pa.Table.from_batches(asks), same_label, k), []
            for low in range(first, len(batch), CANDIDATES_AT_ONCE):
                some = batch.slice(low, CANDIDATES_AT_ONCE)
                anchors.scan(some["id"].to_numpy(), some["label"].to_numpy(), _matrix(some["weights"], anchors.vectors.shape[1]))
        if anchors:
            yield from anchors.found()

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return (dealt.mapInArrow(search, "anchor_id long, slot int, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   id_col: str = "vec_id", label_col: str = "label", weights_col: str = "weights") -> DataFrame:
    """For each anchor and positive, the best negatives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of ``weights_col``, arrays of whole numbers. An
    anchor's positives are its best ``positives`` other rows of the same label.
    Negatives are rows of other labels whose score is ``least`` to ``most``
    percent of the positive's; a positive with a score below 0 has none. Equal
    scores go to the smaller id, and where fewer rows qualify, all are returned.

    Rows with a null id, label or weights take no part. An id that repeats
    counts once, with its smallest label and weights. Missing components are 0.
    Scores times ``most`` must stay below 2**53.
    """
    ship_package(vectors.sparkSession)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), F.col(weights_col).alias("weights")).alias("best"),
                           is_anchor.alias("asks"))
            .where("id is not null and best.label is not null and best.weights is not null")
            .groupBy("id").agg(F.min("best").alias("best"), F.max("asks").alias("asks")).select("id", "best.*", "asks"))
    rows = written(rows, "labelled-vectors")
    anchors = rows.where("asks")
    whole = anchors.select("id", "label", "weights", F.array(F.lit(-ANY)).alias("lows"), F.array(F.lit(ANY)).alias("highs"))
    near = written(best_in_windows(rows, whole, True, positives)
                   .select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    hundreds = lambda x: (x - F.pmod(x, F.lit(100))) / 100
    windows = (near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("slot", "positive_score"))).alias("found"))
               .select("id", F.transform("found", lambda x: -hundreds(-least * x.positive_score)).cast("array<long>").alias("lows"),
                       F.transform("found", lambda x: hundreds(most * x.positive_score)).cast("array<long>").alias("highs")))
    return (best_in_windows(rows, anchors.join(windows, "id").select("id", "label", "weights", "lows", "highs"), False, negatives)
            .join(near, ["anchor_id", "slot"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
