"""Approximate summaries and approximate neighbour search.

* distinct raters per movie: theta sketches, which do not depend on row order;
* rating quantiles per movie: Greenwald-Khanna (``percentile_approx``);
* heavy movies: one pass of mergeable Misra-Gries summaries, k counters per
  task, so memory is bounded whatever the data size;
* genre neighbours: MinHash bands over genre sets pick candidate pairs of
  genre-set keys, scored exactly;
* rating neighbours: cosines estimated from coordinated samples of each
  movie's raters; the best estimates are rescored with the exact cosine.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import rating_valid
from reelrank.operators import neighbors as nb
from reelrank.session import ensure_checkpoint_dir, ship_package


def approx_distinct_raters(ratings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per movie from a mergeable theta sketch.

    A theta sketch keeps the 2^lg_k smallest hashes of the ids, so small groups
    are exact, the estimate is the same in any row order, and memory per movie is
    bounded (relative standard error about 1 / sqrt(2^lg_k), 0.8% at lg_k = 14).
    Sketches merge before the shuffle.
    """
    return ratings.groupBy("movie_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_k)).cast("double").alias("estimate"))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of each movie's valid ratings."""
    counted = ratings.filter(rating_valid())
    return counted.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("q")).select(
        "movie_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


_MG_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("count", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("cut", T.LongType())])


def _misra_gries(counters: int):
    def summarise(batches):
        kept: dict[int, int] = {}
        rows = cut_total = 0
        for pdf in batches:
            rows += len(pdf)
            for item, c in pdf["movie_id"].value_counts().items():
                kept[int(item)] = kept.get(int(item), 0) + int(c)
            if len(kept) > counters:
                cut = sorted(kept.values(), reverse=True)[counters]
                cut_total += cut
                kept = {i: c - cut for i, c in kept.items() if c > cut}
        ids = list(kept.keys()) + [None]
        counts = list(kept.values()) + [0]
        zeros = [0] * len(kept)
        yield pd.DataFrame({"movie_id": pd.array(ids, dtype="Int64"),
                            "count": pd.array(counts, dtype="Int64"),
                            "rows": pd.array(zeros + [rows], dtype="Int64"),
                            "cut": pd.array(zeros + [cut_total], dtype="Int64")})
    return summarise


def approx_heavy_movies(ratings: DataFrame, min_share: float = 0.01, counters: int = 4096) -> DataFrame:
    """Movies with at least ``min_share`` of all rating rows, found in one pass.

    Each task keeps at most ``counters`` Misra-Gries counters; adding exact
    batch counts and then subtracting the (counters+1)-th largest count keeps
    the summary mergeable, and the total subtracted, D, bounds every
    undercount: a movie's true rows lie in [c, c + D] with D <= N /
    (counters + 1). Movies whose upper bound reaches ``min_share`` are
    reported with the midpoint estimate.
    """
    ship_package(ratings.sparkSession)
    ensure_checkpoint_dir(ratings.sparkSession)
    summary = (ratings.select("movie_id").mapInPandas(_misra_gries(counters), _MG_SCHEMA)
               .checkpoint(eager=True))
    totals = summary.agg(F.sum("rows").alias("n"), F.sum("cut").alias("d")).first()
    n, d = int(totals["n"] or 0), int(totals["d"] or 0)
    if n == 0:
        return summary.select("movie_id", F.lit(0.0).alias("share")).limit(0)
    counts = (summary.filter(F.col("movie_id").isNotNull()).groupBy("movie_id")
              .agg(F.sum("count").alias("c")))
    return (counts.filter((F.col("c") + F.lit(d)) >= F.lit(min_share * n))
            .select("movie_id", ((F.col("c") + F.lit(d / 2.0)) / F.lit(float(n))).alias("share")))


# ------------------------------------------------------------- genre MinHash

def approx_genre_neighbors(members: DataFrame, k: int = 10, bands: int = 32, rows: int = 2) -> DataFrame:
    """Near-best genre-set neighbours; candidate key pairs come from MinHash bands.

    ``members`` is (item_id, key) with the sorted genre-set key. Movies with
    a non-empty genre set get a list; every returned pair carries its exact
    similarity.
    """
    keys = members.select("key").distinct().select(
        "key", F.filter(F.split("key", "[|]"), lambda g: g != "").alias("g"))
    hashes = keys.select("key", "g", F.posexplode(F.array_repeat(F.lit(0), bands * rows)).alias("i", "z"))
    mins = hashes.select("key", "g", "i", F.explode("g").alias("name")).groupBy("key", "i").agg(
        F.min(F.xxhash64(F.col("i"), F.col("name"))).alias("h"))
    banded = (mins.withColumn("band", (F.col("i") / rows).cast("int"))
              .groupBy("key", "band").agg(F.xxhash64(F.sort_array(F.collect_list(
                  F.struct("i", "h")))).alias("bucket")))
    a = banded.select(F.col("key").alias("key_a"), "band", "bucket")
    b = banded.select(F.col("key").alias("key_b"), "band", "bucket")
    cand = a.join(b, ["band", "bucket"]).select("key_a", "key_b").distinct()
    sets = keys.select("key", "g")
    scored = (cand.join(sets.select(F.col("key").alias("key_a"), F.col("g").alias("ga")), "key_a")
              .join(sets.select(F.col("key").alias("key_b"), F.col("g").alias("gb")), "key_b")
              .select("key_a", "key_b", (F.size(F.array_intersect("ga", "gb"))
                                         / F.sqrt(F.size("ga") * F.size("gb"))).alias("score")))
    listed = members.filter(F.col("key") != "")
    top = nb.key_top_candidates(members, scored, listed.select("key"), k + 1)
    return nb.expand_to_items(listed, top, k).withColumnRenamed("item_id", "movie_id")


# ------------------------------------------------- sampled rating vectors

def approx_rating_neighbors(cells: DataFrame, k: int = 10, sample: int = 256) -> DataFrame:
    """Near-best rating-cosine neighbours with exact scores for returned pairs.

    A movie with more than about ``sample`` raters is represented by those
    whose hash is lowest. All movies use the same hash, so the users that two
    samples share are a sample of the users that the movies share, and their
    products, scaled up, estimate the cosine; it is exact where neither movie
    was sampled. Work per user thus stops growing with a movie's popularity.
    The 2k best estimates of each movie are then scored exactly, reading the
    raters of the less rated movie of the pair.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    cells = cells.select("movie_id", "user_id", "value").checkpoint(eager=True)
    movies = cells.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"),
                                           F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    share = F.least(F.lit(1.0), sample / F.col("raters"))
    draw = F.pmod(F.xxhash64("user_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    weight = F.when(F.col("norm") > 0, F.col("value") / F.col("norm")).otherwise(0.0)
    drawn = cells.join(movies, "movie_id").filter(draw < share).select(
        "movie_id", "user_id", F.struct(weight.alias("weight"), share.alias("share")).alias("value"))
    product = F.col("va.weight") * F.col("vb.weight") / F.least("va.share", "vb.share")
    guesses = nb.both_ways(nb.user_salted_pairs(drawn).groupBy("a", "b").agg(F.sum(product).alias("guess")), "guess")
    best = Window.partitionBy("a").orderBy(F.round("guess", 9).desc(), "b")
    sides = [movies.select(F.col("movie_id").alias(x), F.col("raters").alias(f"n{x}"), F.col("norm").alias(f"norm_{x}"))
             for x in "ab"]
    fewer_a = F.struct("na", "a") < F.struct(F.col("nb").alias("na"), F.col("b").alias("a"))
    chosen = (guesses.withColumn("r", F.row_number().over(best)).filter(F.col("r") <= 2 * k)
              .join(sides[0], "a").join(sides[1], "b")
              .select("a", "b", (F.col("norm_a") * F.col("norm_b")).alias("norms"),
                      F.when(fewer_a, F.col("a")).otherwise(F.col("b")).alias("fewer"),
                      F.when(fewer_a, F.col("b")).otherwise(F.col("a")).alias("more"))
              .checkpoint(eager=True))
    dots = (chosen.select("fewer", "more").distinct()
            .join(cells.select(F.col("movie_id").alias("fewer"), "user_id", F.col("value").alias("v")), "fewer")
            .join(cells.select(F.col("movie_id").alias("more"), "user_id", F.col("value").alias("w")), ["more", "user_id"])
            .groupBy("fewer", "more").agg(F.sum(F.col("v") * F.col("w")).alias("dot")))
    score = F.when(F.col("norms") > 0, F.col("dot") / F.col("norms")).otherwise(0.0)
    ranked = Window.partitionBy("a").orderBy(F.round("score", 9).desc(), "b")
    return (chosen.join(dots, ["fewer", "more"]).withColumn("score", score)
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select(F.col("a").alias("movie_id"), F.col("rank").cast("int"), F.col("b").alias("neighbor_id"), "score"))
