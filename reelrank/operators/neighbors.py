"""Exact top-k neighbour search by cosine-style similarity.

Two shapes of data occur:

* **Keyed vectors** (genre sets, TF-IDF of genre text). Every movie's vector is
  fixed by a key (its sorted genre set or its genres string), and there are a
  few hundred keys for tens of thousands of movies. Scores are computed once
  per pair of keys (in blocked matrix products), never per pair of movies.
* **Item vectors** (rating vectors). Each movie has its own vector. For the best
  pairs alone, movies are dealt to blocks, and a task sums all pairs of its
  movies from the cells of their users. Where every pair is wanted, pairs come
  from an equi-join on the user, salted so one very active user is spread
  over several tasks.

Zero scores count: every candidate is ranked, so movies sharing
nothing with the query fill a short list in movie_id order. The fill is exact
without scoring all pairs. With non-negative scores, the true top k can only
contain, per key, that key's k + 1 lowest member ids, and among zero-score
movies only the k + 1 lowest ids overall (a movie with a larger id has at
least k + 1 movies ranked before it, one of which may be the query itself).
With possibly negative scores, a query's zero pool grows by the number of its
own negative neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import rank_score
from reelrank.session import ship_package, unpacked, written


def lowest_ids(ids: DataFrame, col: str, n: int) -> list[int]:
    """The n smallest values of ``col`` (a distributed top-n, at most n values fetched)."""
    return [r[0] for r in ids.select(col).orderBy(col).limit(n).collect()]


def _ranked(df: DataFrame, part: str, item: str, score: str, k: int, rank: str = "rank") -> DataFrame:
    w = Window.partitionBy(part).orderBy(rank_score(score).desc(), F.col(item).asc())
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


# ------------------------------------------------------------ keyed vectors

# Query keys that one task scores at once, at most about, and scores that it holds at once.
KEYS_AT_ONCE = 1024
SCORES_AT_ONCE = 2_000_000


def _key_matrix(rows: pa.RecordBatch | pa.Table, names: pa.Array) -> np.ndarray:
    """The weights of the features ``names`` for each row."""
    if isinstance(rows, pa.Table):
        rows = rows.combine_chunks().to_batches()[0]
    row = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["features"]).to_numpy())
    column = pc.fill_null(pc.index_in(rows["features"].flatten(), value_set=names), -1).to_numpy()
    known, out = column >= 0, np.zeros((len(rows), len(names)))
    out[row[known], column[known]] = rows["weights"].flatten().to_numpy()[known]
    return out


def best_key_pairs(features: DataFrame, members: DataFrame, query_keys: DataFrame, depth: int,
                   kernel: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Per query key, the ``depth`` best keys of ``members`` that share a feature with it.

    ``features`` is (key, feature, weight). The score is the dot product, or
    what the rising function ``kernel`` makes of it; ties go to the key with
    the lowest member. Returns (key_a, key_b, score), key_a == key_b included.

    Each block of query keys meets the other keys as a stream, in matrix
    products of bounded size, so that pairs of keys are neither stored nor shuffled.
    """
    spark = features.sparkSession
    ship_package(spark)
    vectors = (features.groupBy("key").agg(F.collect_list(F.struct("feature", "weight")).alias("terms"))
               .select("key", F.col("terms.feature").alias("features"), F.col("terms.weight").alias("weights")))
    asked = query_keys.select("key").distinct().join(vectors, "key")
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(asked.count() / KEYS_AT_ONCE))
    lowest = members.groupBy("key").agg(F.min("item_id").alias("lowest"))
    cols = ["block", "turn", "lowest", "key", "features", "weights"]
    left = asked.withColumns({"block": F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"), "turn": F.lit(0), "lowest": F.lit(None).cast("long")})
    right = vectors.join(lowest, "key").withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "turn": F.lit(1)})

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, queries, seen = [], None, 0
        for batch in batches:
            split = int(np.searchsorted(batch["turn"].to_numpy(), 1))
            if split:
                first.append(batch.slice(0, split))
            if split == len(batch):
                continue
            if not first:
                return
            if queries is None:
                asked_keys = pa.Table.from_batches(first)
                names = pc.unique(pa.concat_arrays([x["features"].flatten() for x in first]))
                queries = _key_matrix(asked_keys, names)
                places, scores, keys = np.empty((len(queries), 0), np.int64), np.empty((len(queries), 0)), np.empty((len(queries), 0), object)
            step = max(1, SCORES_AT_ONCE // max(queries.shape))
            for low in range(split, len(batch), step):
                part = batch.slice(low, step)
                dots = queries @ _key_matrix(part, names).T
                found = kernel(dots) if kernel else dots
                # Rounded scores first, then the order of the stream, which is that of the lowest members.
                place = (np.rint(found * 1e9).astype(np.int64) << 32) - np.arange(seen, seen + len(part))
                place[dots <= 0] = np.iinfo(np.int64).min
                seen += len(part)
                places, scores = np.hstack([places, place]), np.hstack([scores, found])
                top = np.argpartition(places, max(0, places.shape[1] - depth), axis=1)[:, -depth:]
                names_of = part["key"].to_numpy(zero_copy_only=False)
                old = keys.shape[1]
                before = np.take_along_axis(keys, np.minimum(top, old - 1), 1) if old else None
                new = names_of[np.maximum(top - old, 0)]
                keys = np.where(top < old, before, new) if old else new
                places, scores = np.take_along_axis(places, top, 1), np.take_along_axis(scores, top, 1)
        if queries is not None:
            row, column = np.nonzero(places > np.iinfo(np.int64).min)
            yield pa.record_batch([asked_keys["key"].combine_chunks().take(pa.array(row)), pa.array(keys[row, column], pa.string()), scores[row, column]],
                                  names=["key_a", "key_b", "score"])

    return (left.select(cols).unionByName(right.select(cols)).repartitionById(blocks, "block").sortWithinPartitions("turn", "lowest")
            .mapInArrow(best, "key_a string, key_b string, score double"))


def key_top_candidates(members: DataFrame, pair_scores: DataFrame, query_keys: DataFrame,
                       depth: int, zero_score: float = 0.0,
                       eligible: Column | None = None) -> DataFrame:
    """Per query key, the best ``depth`` candidate movies, zero scores included.

    ``members``: (item_id, key) for every candidate movie.
    ``pair_scores``: (key_a, key_b, score) for key pairs with a shared
    feature, at least each query key's best ``depth``; every score must be >=
    ``zero_score``, the score of a pair sharing nothing. ``query_keys``: (key) to answer. ``eligible`` optionally
    restricts candidates (a condition on members' columns).
    Returns (key, rank, item_id, score) with rank 1..depth.

    Only the best ``depth`` keys of a query key, by score and then lowest
    member, are expanded to movies: every key before another one holds a movie
    that is ranked before all of the other's.
    """
    cand_members = members if eligible is None else members.filter(eligible)
    heads = _ranked(cand_members.withColumn("_z", F.lit(0.0)), "key", "item_id", "_z", depth,
                    "_r").select(F.col("key").alias("key_b"), "item_id")
    lowest = heads.groupBy("key_b").agg(F.min("item_id").alias("lowest"))
    qk = query_keys.select("key").distinct()
    reached = (pair_scores.join(qk.select(F.col("key").alias("key_a")), "key_a", "left_semi")
               .join(lowest, "key_b"))
    scored = (_ranked(reached, "key_a", "lowest", "score", depth).join(heads, "key_b")
              .select(F.col("key_a").alias("key"), "item_id", "score"))
    pool = lowest_ids(cand_members, "item_id", depth)
    if pool:
        zeros = qk.select("key", F.explode(F.array(*[F.lit(i) for i in pool])).alias("item_id"),
                          F.lit(float(zero_score)).alias("score"))
        scored = scored.unionByName(zeros)
    best = scored.groupBy("key", "item_id").agg(F.max("score").alias("score"))
    return _ranked(best, "key", "item_id", "score", depth).select("key", "rank", "item_id", "score")


def expand_to_items(items: DataFrame, key_top: DataFrame, k: int) -> DataFrame:
    """Per item (item_id, key): its key's candidates without itself, ranks 1..k.

    Returns (item_id, rank, neighbor_id, score).
    """
    joined = items.select("item_id", "key").join(
        key_top.select("key", F.col("item_id").alias("neighbor_id"), "score",
                       F.col("rank").alias("key_rank")), "key")
    joined = joined.filter(F.col("neighbor_id") != F.col("item_id"))
    w = Window.partitionBy("item_id").orderBy("key_rank")
    return (joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "score"))


def expand_to_queries(queries: DataFrame, key_top: DataFrame, k: int) -> DataFrame:
    """Per query (query_id, item_id, key): candidates without the query item, ranks 1..k."""
    joined = queries.select("query_id", "item_id", "key").join(
        key_top.select("key", F.col("item_id").alias("neighbor_id"), "score",
                       F.col("rank").alias("key_rank")), "key")
    joined = joined.filter(F.col("neighbor_id") != F.col("item_id"))
    w = Window.partitionBy("query_id").orderBy("key_rank")
    return (joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("query_id", "item_id", F.col("rank").cast("int").alias("rank"),
                    "neighbor_id", "score"))


# ------------------------------------------------------------- item vectors

def user_salted_pairs(cells: DataFrame, left: DataFrame | None = None,
                      chunk: int = 2048) -> DataFrame:
    """Pairs of distinct movies rated by the same user, with both cell values.

    ``cells`` is (movie_id, user_id, value), one row per pair. With ``left``
    (a one-column DataFrame of movie_id) the first movie is one of those;
    without it each pair comes once, with a < b. A user with d cells is split into ceil(d / chunk) salt buckets:
    the left side is hashed into a bucket, the right side is replicated to
    all of them, so the user's pairs are produced by several tasks.
    Returns (a, b, va, vb) rows, one per shared user.
    """
    activity = cells.groupBy("user_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("buckets"))
    with_b = cells.join(activity, "user_id")
    lhs = with_b if left is None else with_b.join(left.select("movie_id").distinct(), "movie_id",
                                                  "left_semi")
    lhs = lhs.select("user_id", F.col("movie_id").alias("a"), F.col("value").alias("va"),
                     F.pmod(F.xxhash64("movie_id"), F.col("buckets")).cast("int").alias("salt"))
    rhs = with_b.select("user_id", F.col("movie_id").alias("b"), F.col("value").alias("vb"),
                        F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("salt"))
    # Few bytes make many pairs, so the cells are dealt to all tasks whatever their size.
    lhs = lhs.repartition(int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id", "salt")
    wanted = F.col("a") < F.col("b") if left is None else F.col("a") != F.col("b")
    return lhs.join(rhs, ["user_id", "salt"]).filter(wanted).select("a", "b", "va", "vb")


def both_ways(pairs: DataFrame, value: str) -> DataFrame:
    """Pairs (a, b, value) with each one's mirror image (b, a, value)."""
    return pairs.select(F.inline(F.array(
        F.struct("a", "b", value), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), value))))


def unit_vectors(cells: DataFrame) -> DataFrame:
    """Cells divided by their movie's norm, so that products of vectors are cosines; a zero vector stays zero."""
    norms = cells.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    return cells.join(unpacked(norms), "movie_id").select("movie_id", "user_id", F.when(
        F.col("norm") > 0, F.col("value") / F.col("norm")).otherwise(F.lit(0.0)).alias("value"))


def cosine_item_pairs(cells: DataFrame, left: DataFrame | None = None) -> DataFrame:
    """Cosine of full item vectors for every pair sharing a user: (a, b, score).

    Norms cover all of an item's entries, not only the shared ones; a zero
    vector gives cosine 0. Cells are divided by their item's norm before they are
    paired, so the pairs, which are many more, need no further join.
    """
    scores = (user_salted_pairs(unit_vectors(cells), left).groupBy("a", "b")
              .agg(F.sum(F.col("va") * F.col("vb")).alias("score")))
    return both_ways(scores, "score") if left is None else scores


# Cells that one task holds, and pairs that it sums at once, at most about.
CELLS_PER_TASK = 8_000_000
PAIRS_AT_ONCE = 2_000_000


def _cells_by_block(cells: DataFrame, left: DataFrame | None) -> DataFrame:
    """Each user's cells of a block of movies beside those of a part of all movies; a partition for each block and part.

    The number of blocks follows the cores and not the data, so that what is
    shuffled grows with the cells. More cells make more parts.
    """
    cells = cells.where("user_id is not null and movie_id is not null")
    blocks, parts = 2 * cells.sparkSession.sparkContext.defaultParallelism, max(1, math.ceil(cells.count() / CELLS_PER_TASK))
    block, part = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"), F.pmod(F.hash("movie_id"), F.lit(parts))
    if left is not None:
        cells = cells.join(left.select("movie_id", F.lit(True).alias("asked")).distinct(), "movie_id", "left")
        block = F.when(F.col("asked"), block)
    users = cells.groupBy("user_id").agg(F.collect_list(F.struct(block.alias("block"), part.alias("part"), "movie_id", "value")).alias("cells"))
    dealt = (users.select("cells", F.explode(F.array_distinct("cells.block")).alias("block")).where("block is not null")
             .select("cells", "block", F.explode(F.array_distinct("cells.part")).alias("part")))
    own = F.filter("cells", lambda cell: cell["block"] == F.col("block"))
    other = F.filter("cells", lambda cell: cell["part"] == F.col("part")) if parts > 1 else F.col("cells")
    return (dealt.select((F.col("block") * parts + F.col("part")).alias("task"), own.alias("own"), other.alias("other"))
            .select("task", *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("own", "other") for name in ("movie_id", "value")])
            .repartitionById(blocks * parts, "task"))


def best_shared_sums(cells: DataFrame, k: int, left: DataFrame | None = None) -> DataFrame:
    """Per movie, the k others with the highest sum of products over shared users, and all with a negative one.

    ``cells`` is (movie_id, user_id, value), one row per pair. With ``left`` (movie_id)
    only its movies get lists. Returns (a, b, score, best); a negative sum
    comes without ``best``, and once more with it if it is among the k. Where cells
    are so many that they make parts, a movie has the k best of each part.

    Users' cells are shuffled; pairs of movies never leave the task that sums them.
    """
    ship_package(cells.sparkSession)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [*batches]
        if not found:
            return
        rows = pa.Table.from_batches(found)
        sizes, own_sizes = (pc.list_value_length(rows[name]).to_numpy() for name in ("other_movie_id", "own_movie_id"))
        own, weight, other, value = (pc.list_flatten(rows[name]).to_numpy() for name in rows.column_names[1:])
        del found, rows
        (names, own), (movies, other) = (np.unique(ids, return_inverse=True) for ids in (own, other))
        order = np.argsort(own, kind="stable")
        own, weight, user = own[order], weight[order], np.repeat(np.arange(len(sizes)), own_sizes)[order]
        starts, ends = np.cumsum(sizes) - sizes, np.cumsum(sizes[user])
        pair, total, low = np.empty(0, np.int64), np.empty(0), 0
        while low < len(own):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + PAIRS_AT_ONCE, "right")))
            n = sizes[user[low:high]]
            at = np.repeat(starts[user[low:high]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            pair = np.concatenate([pair, np.repeat(own[low:high] * len(movies), n) + other[at]])
            total = np.concatenate([total, np.repeat(weight[low:high], n) * value[at]])
            order = np.argsort(pair)
            first = np.flatnonzero(np.diff(pair[order], prepend=-1))
            pair, total = pair[order][first], np.add.reduceat(total[order], first)
            # The last movie can have more users to come.
            done = len(pair) if high == len(own) else int(np.searchsorted(pair, pair[-1] // len(movies) * len(movies)))
            a, b, score = pair[:done] // len(movies), pair[:done] % len(movies), total[:done]
            pair, total, low = pair[done:], total[done:], high
            apart = names[a] != movies[b]
            a, b, score = a[apart], b[apart], score[apart]
            place = np.rint(score * 1e9)
            order = np.lexsort((b, -place, a))
            group = a[order]
            top = order[np.arange(len(group)) - np.searchsorted(group, group) < k]
            for rows, listed in ((top, True), (np.flatnonzero(place < 0), False)):
                yield pa.record_batch([names[a[rows]], movies[b[rows]], score[rows], np.full(len(rows), listed)], names=["a", "b", "score", "best"])

    return _cells_by_block(cells, left).mapInArrow(best, "a long, b long, score double, best boolean")


def nearest_items(cells: DataFrame, k: int, left: DataFrame | None = None) -> DataFrame:
    """Per movie with cells, or of ``left`` (movie_id), the k nearest others by cosine, zero scores included: (a, rank, b, score)."""
    items = cells.select(F.col("movie_id").alias("item_id")).distinct()
    asked = items if left is None else items.join(left.select(F.col("movie_id").alias("item_id")), "item_id", "left_semi")
    return _with_zero_scores(best_shared_sums(unit_vectors(cells), k, left), items, asked.select(F.col("item_id").alias("a")), k)


def top_k_item_pairs(pairs: DataFrame, universe: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Per query item, the k best other items of ``universe``, zero scores included.

    ``pairs`` (a, b, score) holds every pair with a possibly non-zero score
    (any sign); absent pairs score 0. ``universe`` is (item_id) of all
    candidates, ``queries`` is (a) of the items needing a list.
    Returns (a, rank, b, score).
    """
    best = _ranked(pairs, "a", "b", "score", k).select("a", "b", "score", F.lit(True).alias("best"))
    below = pairs.where(rank_score("score") < 0).select("a", "b", "score", F.lit(False).alias("best"))
    asked = queries.select("a").distinct()
    return _with_zero_scores(best.unionByName(below).join(asked, "a", "left_semi"), universe, asked, k)


def _with_zero_scores(pairs: DataFrame, universe: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """:func:`top_k_item_pairs` from each queried item's best k pairs, marked ``best``, and all negative ones, not marked.

    An item with fewer than k positive scores has all of them among these, so
    what is missing can only score 0.
    """
    kept = written(pairs, "item-pairs")
    negative = kept.where("not best").groupBy("a").agg(F.count(F.lit(1)).cast("int").alias("c"))
    pool = lowest_ids(universe, "item_id", k + 1 + int(negative.agg(F.max("c")).first()[0] or 0))
    cand = kept.where("best").select("a", "b", "score")
    if pool:
        own = F.slice(F.lit(pool), 1, F.lit(k + 1) + F.coalesce("c", F.lit(0)))
        fill = (queries.join(negative, "a", "left")
                .select("a", F.explode(own).alias("b"))
                .filter(F.col("a") != F.col("b"))
                .join(unpacked(kept.select("a", "b")), ["a", "b"], "left_anti")
                .withColumn("score", F.lit(0.0)))
        cand = cand.unionByName(fill)
    return _ranked(cand, "a", "b", "score", k).select("a", F.col("rank").cast("int"), "b", "score")


def top_k_counts(pairs: DataFrame, k: int) -> DataFrame:
    """Per a, the k pairs with the largest count n, ties to the lower b: (a, rank, b, n)."""
    w = Window.partitionBy("a").orderBy(F.col("n").desc(), F.col("b").asc())
    return (pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("a", F.col("rank").cast("int"), "b", "n"))
