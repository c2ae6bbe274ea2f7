"""Approximate summary and neighbour jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import approx
from reelrank.operators.similar_movies import active_rating_cells, genre_members
from reelrank.plans.shape import shape
from reelrank.sources import tables as T

NEIGHBORS = "movie_id bigint, rank int, neighbor_id bigint, score double"


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per movie (theta sketches)."""
    return shape(approx.approx_distinct_raters(T.ratings(spark, folder)),
                 "movie_id bigint, estimate double")


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of each movie's valid ratings, approximately."""
    return shape(approx.approx_rating_quantiles(T.ratings(spark, folder)),
                 "movie_id bigint, n bigint, p50 double, p90 double")


def approx_heavy_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies drawing at least one percent of rating rows, in one bounded-memory pass."""
    return shape(approx.approx_heavy_movies(T.ratings(spark, folder)), "movie_id bigint, share double")


def approx_genre_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-best genre neighbours of every catalog movie via MinHash candidates."""
    return shape(approx.approx_genre_neighbors(genre_members(T.movies(spark, folder))), NEIGHBORS)


def approx_rating_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-best rating neighbours via sampled rating vectors."""
    return shape(approx.approx_rating_neighbors(active_rating_cells(T.ratings(spark, folder))),
                 NEIGHBORS)
