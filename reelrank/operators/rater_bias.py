"""Movie scores corrected for strict and generous users.

Every user ``u`` and movie ``i`` has one bias. Together they minimise, over all
ratings ``r``,

    (r - mean - b_u - b_i)^2 + reg (b_u^2 + b_i^2)

At the minimum each user's bias follows from those of the rated movies, so only
the movies' biases are solved for, by conjugate gradients. A step is two
aggregations over the ratings; what it keeps is one row a movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ratings import current_ratings
from reelrank.session import ensure_checkpoint_dir


def _per_movie(cells: DataFrame, values: DataFrame, reg: float) -> DataFrame:
    """``(movie_id, shared)``: the sum over a movie's raters of the damped mean ``value`` of what each rated."""
    users = (cells.join(values, "movie_id").groupBy("user_id")
             .agg((F.sum("value") / (F.count(F.lit(1)) * (1 + reg))).alias("part")))
    return cells.select("user_id", "movie_id").join(users, "user_id").groupBy("movie_id").agg(F.sum("part").alias("shared"))


def movie_biases(cells: DataFrame, mean: float, reg: float = 0.01, tolerance: float = 1e-6) -> DataFrame:
    """``(movie_id, n, mean, bias)`` for ``(user_id, movie_id, rating)`` cells, one for each pair.

    No bias is further than ``tolerance`` from the exact solution. One round of
    averaging users, then movies, brings any two sets of biases closer by
    ``1 / (1 + reg)^2`` in their largest difference. So the largest change that
    such a round would still make bounds the error of every movie, however few
    ratings it has.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    cells = cells.select("user_id", "movie_id", (F.col("rating") - mean).alias("value")).checkpoint(eager=True)
    users = cells.groupBy("user_id").agg((F.sum("value") / (F.count(F.lit(1)) * (1 + reg))).alias("part"))
    weight, residual, step, image = (F.col(x) for x in ("weight", "residual", "step", "image"))
    state = (cells.join(users, "user_id").groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.sum(F.col("value") - F.col("part")).alias("residual"))
             .withColumn("weight", F.col("n") * (1 + reg))
             .withColumns({"bias": F.lit(0.0), "step": residual / weight}).checkpoint(eager=True))
    enough = tolerance * (1 - (1 + reg) ** -2)
    measure = lambda: state.agg(F.sum(residual * residual / weight), F.max(F.abs(residual / weight))).first()
    size, largest = measure()
    while largest is not None and largest > enough:
        shared = _per_movie(cells.select("user_id", "movie_id"), state.select("movie_id", step.alias("value")), reg)
        moved = state.join(shared, "movie_id").withColumn("image", weight * step - F.col("shared")).checkpoint(eager=True)
        length = size / moved.agg(F.sum(step * image)).first()[0]
        state = moved.withColumns({"bias": F.col("bias") + length * step, "residual": residual - length * image})
        before, (size, largest) = size, measure()
        state = state.withColumn("step", residual / weight + size / before * step).drop("image", "shared")
    return state.select("movie_id", "n", (F.col("mean") + mean).alias("mean"), "bias")


def rater_adjusted_scores(ratings: DataFrame, movies: DataFrame, reg: float = 0.01) -> DataFrame:
    """``(movie_id, title, n, mean, score)`` of every catalog movie with a current rating; ``score`` is the mean of all ratings plus its bias."""
    cells = current_ratings(ratings).join(movies.select("movie_id"), "movie_id", "left_semi").select("user_id", "movie_id", "rating")
    mean = cells.agg(F.avg("rating")).first()[0] or 0.0
    return (movie_biases(cells, mean, reg).join(movies.select("movie_id", "title"), "movie_id")
            .select("movie_id", "title", "n", "mean", (F.col("bias") + mean).alias("score")))
