"""Adjusted scores, taste groups, folded-in users and changed recommendations against direct computations."""

from __future__ import annotations

import numpy as np
import pytest
from reelrank.operators import rater_bias, taste
from reelrank.operators.ratings import current_ratings
from reelrank.operators.stats import user_genre_affinity
from reelrank.plans import recommenders
from reelrank.sources import tables as T


def test_adjusted_scores_without_ratings(spark):
    cells = spark.createDataFrame([], "user_id long, movie_id long, rating double")
    assert rater_bias.movie_biases(cells, 0.0).collect() == []


def test_equal_and_missing_profiles(spark):
    same = spark.createDataFrame([(i, [0.5, 0.5]) for i in range(20)], "user_id long, profile array<double>")
    users, _ = taste.taste_groups(same)
    assert {(row.taste_group, row.distance) for row in users.collect()} == {(users.first().taste_group, 0.0)}
    assert taste.taste_groups(same.limit(0))[0].collect() == []


def _recommended(spark, movies, ratings, folder):
    movies.select("movie_id", "title", "genres").write.parquet(f"{folder}/movies.parquet")
    ratings.select("user_id", "movie_id", "rating", "rated_at").write.parquet(f"{folder}/ratings.parquet")
    return recommenders.item_based_user_recommend(spark, str(folder)).collect()
