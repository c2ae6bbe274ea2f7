"""Groups of users who rate the same genres.

A user's profile is the share of each genre in what they rated. k-means finds
the groups; each group's centre is the mean profile of its users.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import UNLISTED
from reelrank.operators.catalog import genre_vocabulary
from reelrank.operators.stats import user_genre_affinity
from reelrank.session import ensure_checkpoint_dir


def genre_profiles(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, list[str]]:
    """``(user_id, profile)`` and the genres that the profile's places stand for.

    The vocabulary is a few dozen names, whatever the number of movies. Users
    who rated no movie with a genre have no profile.
    """
    genres = sorted(row.genre for row in genre_vocabulary(movies).collect() if row.genre != UNLISTED)
    counts = user_genre_affinity(ratings, movies).where(F.col("genre") != UNLISTED)
    per_user = counts.groupBy("user_id").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("genre", "n"))).alias("found"))
    shares = [F.coalesce(F.col("found")[genre] / F.col("total"), F.lit(0.0)) for genre in genres]
    return per_user.select("user_id", F.array(*shares).cast("array<double>").alias("profile")), genres


def taste_groups(profiles: DataFrame, k: int = 8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``(user_id, taste_group, distance)`` of every user, and ``(taste_group, n_users, centre)`` of every group with users.

    ``distance`` is Euclidean, to the centre of the user's own group. Equal
    profiles are in one group. No profiles give no rows.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    points = profiles.withColumn("features", array_to_vector("profile")).checkpoint(eager=True)
    if points.isEmpty():
        grouped = points.withColumn("taste_group", F.lit(0))
    else:
        model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-5, predictionCol="taste_group").fit(points)
        grouped = model.transform(points)
    means = (grouped.select("taste_group", F.posexplode("profile").alias("place", "share"))
             .groupBy("taste_group", "place").agg(F.avg("share").alias("share"), F.count(F.lit(1)).alias("n_users")))
    centres = (means.groupBy("taste_group")
               .agg(F.max("n_users").alias("n_users"), F.sort_array(F.collect_list(F.struct("place", "share")))["share"].alias("centre"))
               .checkpoint(eager=True))
    # One row a group, at most k.
    near = grouped.join(F.broadcast(centres), "taste_group")
    squares = F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return near.select("user_id", "taste_group", distance.alias("distance")), centres


def group_shares(centres: DataFrame, genres: list[str]) -> DataFrame:
    """``(taste_group, n_users, genre, share)``: the mean share of every genre in every group."""
    names = F.array(*map(F.lit, genres)).cast("array<string>")
    return centres.select("taste_group", "n_users", F.inline(F.arrays_zip(names.alias("genre"), F.col("centre").alias("share"))))
