"""Aggregate reports over current ratings, per movie, user, genre, month and year.

Ratings are always reduced per movie (or per user) before they meet the
catalog or a genre explosion, so the expensive side of each join carries one
row per movie, not one per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import rating_valid, release_year
from reelrank.operators.catalog import movie_genres
from reelrank.operators.ratings import current_ratings, join_catalog

# Shared SQL fragment: current ratings as a DuckDB view body.
CURRENT_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0 AND rated_at IS NOT NULL
GROUP BY user_id, movie_id
"""

_GENRE_SET_SQL = ("list_distinct(list_filter(list_transform(string_split(genres, '|'), "
                  "lambda x: lower(trim(x))), lambda x: x <> ''))")


def _per_movie(current: DataFrame) -> DataFrame:
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count, mean, min, max and time span of each movie's current ratings."""
    stats = current_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"))
    return (stats.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("movie_id", "title", "n", "mean", "min_rating", "max_rating",
                    "first_at", "last_at"))


MOVIE_RATING_STATS_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT c.movie_id, m.title, count(*) AS n, avg(c.rating) AS mean,
       min(c.rating) AS min_rating, max(c.rating) AS max_rating,
       min(c.rated_at) AS first_at, max(c.rated_at) AS last_at
FROM c LEFT JOIN movies m USING (movie_id)
GROUP BY c.movie_id, m.title
"""


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: current ratings, their mean and time span, and all raw rows."""
    stats = current_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"),
        F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"))
    raw = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_raw"))
    return stats.join(raw, "user_id").select("user_id", "n", "mean", "first_at", "last_at", "n_raw")


USER_RATING_STATS_SQL = f"""
WITH c AS ({CURRENT_SQL}),
     raw AS (SELECT user_id, count(*) AS n_raw FROM ratings GROUP BY user_id)
SELECT c.user_id, count(*) AS n, avg(c.rating) AS mean, min(c.rated_at) AS first_at,
       max(c.rated_at) AS last_at, any_value(raw.n_raw) AS n_raw
FROM c JOIN raw USING (user_id)
GROUP BY c.user_id
"""


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: catalog movies, current ratings and their mean."""
    per_movie = _per_movie(current_ratings(ratings))
    mg = movie_genres(movies)
    joined = mg.join(per_movie, "movie_id", "left")
    out = joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
        F.sum("total").alias("total"))
    return out.select("genre", "n_movies", F.col("n_ratings").cast("long").alias("n_ratings"),
                      (F.col("total") / F.col("n_ratings")).alias("mean"))


GENRE_RATING_STATS_SQL = f"""
WITH c AS ({CURRENT_SQL}),
     mg AS (SELECT DISTINCT movie_id, unnest({_GENRE_SET_SQL}) AS genre FROM movies WHERE genres IS NOT NULL),
     nm AS (SELECT genre, count(*) AS n_movies FROM mg GROUP BY genre),
     rs AS (SELECT mg.genre, count(*) AS n_ratings, avg(c.rating) AS mean
            FROM mg JOIN c USING (movie_id) GROUP BY mg.genre)
SELECT nm.genre, nm.n_movies, coalesce(rs.n_ratings, 0) AS n_ratings, rs.mean
FROM nm LEFT JOIN rs USING (genre)
"""


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Monthly activity: rows, valid rows, distinct users and mean valid rating."""
    valid = rating_valid("rating")
    rows = ratings.filter(F.col("rated_at").isNotNull()).select(
        F.trunc(F.to_date("rated_at"), "month").alias("month"), "user_id", "rating",
        valid.alias("ok"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("ok").cast("long")).alias("n_valid"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg(F.when(F.col("ok"), F.col("rating"))).alias("mean"))


MONTHLY_RATING_COUNTS_SQL = """
SELECT date_trunc('month', rated_at)::DATE AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0) AS n_valid,
       count(DISTINCT user_id) AS n_users,
       avg(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0) AS mean
FROM ratings WHERE rated_at IS NOT NULL
GROUP BY 1
"""


def release_year_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release year: catalog movies, their current ratings and the mean."""
    years = movies.select("movie_id", release_year("title").alias("year")).filter(
        F.col("year").isNotNull())
    per_movie = _per_movie(current_ratings(ratings))
    out = years.join(per_movie, "movie_id", "left").groupBy("year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_ratings"),
        F.sum("total").alias("total"))
    return out.select("year", "n_movies", "n_ratings",
                      (F.col("total") / F.col("n_ratings")).alias("mean"))


RELEASE_YEAR_STATS_SQL = f"""
WITH c AS ({CURRENT_SQL}),
     y AS (SELECT movie_id, CAST(regexp_extract(trim(title), '\\((\\d{{4}})(?:-\\d{{4}})?\\)$', 1) AS INT) AS year
           FROM movies WHERE regexp_matches(trim(title), '\\((\\d{{4}})(?:-\\d{{4}})?\\)$')),
     ny AS (SELECT year, count(*) AS n_movies FROM y GROUP BY year),
     ry AS (SELECT y.year, count(*) AS n_ratings, avg(c.rating) AS mean FROM y JOIN c USING (movie_id) GROUP BY y.year)
SELECT ny.year, ny.n_movies, coalesce(ry.n_ratings, 0) AS n_ratings, ry.mean
FROM ny LEFT JOIN ry USING (year)
"""


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, min_ratings: int = 50,
                         k: int = 10) -> DataFrame:
    """Per genre, the k best-rated catalog movies with at least ``min_ratings`` current ratings."""
    stats = current_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
    eligible = stats.filter(F.col("n") >= min_ratings)
    mg = movie_genres(movies).join(eligible, "movie_id")
    w = Window.partitionBy("genre").orderBy(F.col("mean").desc(), F.col("n").desc(),
                                            F.col("movie_id").asc())
    ranked = mg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return (ranked.join(movies.select("movie_id", "title"), "movie_id")
            .select("genre", F.col("rank").cast("int"), "movie_id", "title", "n", "mean"))


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH c AS ({CURRENT_SQL}),
     s AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM c GROUP BY movie_id HAVING count(*) >= 50),
     mg AS (SELECT DISTINCT movie_id, unnest({_GENRE_SET_SQL}) AS genre FROM movies WHERE genres IS NOT NULL),
     r AS (SELECT mg.genre, s.movie_id, s.n, s.mean,
                  row_number() OVER (PARTITION BY mg.genre ORDER BY s.mean DESC, s.n DESC, s.movie_id) AS rank
           FROM mg JOIN s USING (movie_id))
SELECT r.genre, r.rank::INT AS rank, r.movie_id, m.title, r.n, r.mean
FROM r JOIN movies m USING (movie_id) WHERE r.rank <= 10
"""


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, genre): current ratings of catalog movies carrying the genre and their mean."""
    joined = join_catalog(current_ratings(ratings).select("user_id", "movie_id", "rating"), movie_genres(movies), ratings)
    return joined.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))


USER_GENRE_AFFINITY_SQL = f"""
WITH c AS ({CURRENT_SQL}),
     mg AS (SELECT DISTINCT movie_id, unnest({_GENRE_SET_SQL}) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT c.user_id, mg.genre, count(*) AS n, avg(c.rating) AS mean
FROM c JOIN mg USING (movie_id) GROUP BY c.user_id, mg.genre
"""
