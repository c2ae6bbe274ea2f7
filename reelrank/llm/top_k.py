"""Exact top-k search by inner product, accumulated term at a time.

A vector is a sparse row of integer term weights. For a block of candidates,
each term's postings are the candidates that hold it; a query's terms scatter
``query weight x posting weight`` into one dense array of scores, from which
the k best are partitioned out. Blocks are merged by rank. Queries and
candidates meet in blocks of bounded size, so memory does not grow with either.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from reelrank.llm.tables import shuffle_partitions
from reelrank.session import ship_package

CANDIDATES_AT_ONCE = 8192
QUERIES_AT_ONCE = 16384
# Queries whose score arrays are filled together.
TILE = 128


def integer_weights(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of weights as the rows of a matrix; missing terms weigh nothing."""
    rows = rows.combine_chunks()
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(*lists: pa.ChunkedArray) -> int:
    return max((int(x.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for x in lists if len(x)), default=0)


def scores(postings: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Scores of every candidate (rows) for every query (columns), term at a time."""
    top = float(np.abs(postings).max(initial=0)) * float(np.abs(queries).max(initial=0)) * postings.shape[1]
    kind = np.int32 if top < 2**31 else np.int64
    total = np.zeros((len(postings), len(queries)), kind)
    for term in range(postings.shape[1]):
        weights = queries[:, term].astype(kind)
        if not weights.any():
            continue
        holders = np.flatnonzero(postings[:, term])
        if len(holders) == len(postings):
            total += postings[:, term].astype(kind)[:, None] * weights
        else:
            total[holders] += postings[holders, term].astype(kind)[:, None] * weights
    return total


def best(total: np.ndarray, k: int, barred: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each column's k highest scores; equal scores prefer the lower row.

    ``barred`` is the row that a column may not choose, or -1.
    """
    allowed = np.ones(total.shape, bool)
    own = np.flatnonzero(barred >= 0)
    allowed[barred[own], own] = False
    if len(total) > k + 1:
        # The (k + 1)-th value leaves k others even where the barred row is above it.
        edge = np.partition(total, len(total) - k - 1, axis=0)[len(total) - k - 1]
        above = (total > edge) & allowed
        ties = (total == edge) & allowed
        allowed = above | ties & (np.cumsum(ties, axis=0) <= k - above.sum(0))
    return np.nonzero(allowed)


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", weights_col: str = "weights") -> DataFrame:
    """The k candidates with the highest inner product for every query row: ``query_id, rank, vec_id, score``.

    ``weights_col`` holds arrays of whole numbers. Candidates are all rows but
    the query's own; equal scores go to the smaller id. Rows with a null id or
    null weights take no part. An id that repeats counts once, with its
    smallest weights. Fewer than k candidates are all returned.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(weights_col).alias("weights"), is_query.alias("asks"))
            .where("id is not null and weights is not null")
            .groupBy("id").agg(F.min("weights").alias("weights"), F.max("asks").alias("asks")))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(math.ceil(n / CANDIDATES_AT_ONCE), min(n, shuffle_partitions(spark)), 1)
    query_blocks = max(1, math.ceil(asking / QUERIES_AT_ONCE))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = (rows.select("id", "weights", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
                  .withColumn("query_block", every(query_blocks)))
    queries = (rows.where("asks").select("id", "weights", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"))
               .withColumn("block", every(blocks)))
    kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return kind.empty_table()
        left = left.sort_by("id")
        ids, asks = left["id"].to_numpy(), right["id"].to_numpy()
        width = _width(left["weights"], right["weights"])
        postings, terms = _matrix(left["weights"], width), _matrix(right["weights"], width)
        at = np.minimum(np.searchsorted(ids, asks), len(ids) - 1)
        own = np.where(ids[at] == asks, at, -1)
        found = []
        for low in range(0, len(asks), TILE):
            total = scores(postings, terms[low:low + TILE])
            row, column = best(total, k, own[low:low + TILE])
            found.append((asks[low + column], ids[row], total[row, column].astype(np.int64)))
        return pa.table([np.concatenate(x) for x in zip(*found)], schema=kind)

    found = (candidates.groupBy("block", "query_block").cogroup(queries.groupBy("block", "query_block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
