"""Jobs over the ratings and catalog tables: cleaning, reports and baselines.

Each function takes a session and the folder holding the tables and returns
the result DataFrame with its documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog, popularity, ratings as R, stats
from reelrank.plans.shape import shape
from reelrank.sources import tables as T

RATING_COLUMNS = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"


# ----------------------------------------------------------- ratings

def ratings_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid rating per user and movie, with the pair's valid row count."""
    df = R.current_ratings(T.ratings(spark, folder), count_rows=True)
    return shape(df, RATING_COLUMNS + ", n_rows bigint")


def ratings_as_of(spark: SparkSession, folder: str, as_of: str = "2010-01-01 00:00:00") -> DataFrame:
    """Each pair's latest valid rating as it stood at ``as_of``."""
    return shape(R.ratings_as_of(T.ratings(spark, folder), as_of), RATING_COLUMNS)


def rating_value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored rating value, invalid values included."""
    return shape(R.rating_value_histogram(T.ratings(spark, folder)),
                 "value double, n bigint, valid boolean")


def rating_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows affected by each kind of data defect."""
    df = R.rating_quality_report(T.ratings(spark, folder), T.movies(spark, folder))
    return shape(df, "issue string, n bigint")


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of movies missing from the catalog, per unknown movie id."""
    df = R.orphan_ratings(T.ratings(spark, folder), T.movies(spark, folder))
    return shape(df, "movie_id bigint, n_rows bigint, n_users bigint, "
                     "first_at timestamp_ntz, last_at timestamp_ntz")


def first_ratings_cap(spark: SparkSession, folder: str, n: int = 100_000) -> DataFrame:
    """The first n ratings rows in (user, movie, time, rating) order."""
    return shape(R.first_ratings_cap(T.ratings(spark, folder), n), RATING_COLUMNS)


def active_user_ratings(spark: SparkSession, folder: str, more_than: int = 80) -> DataFrame:
    """All rows of users with more than ``more_than`` rows."""
    return shape(R.active_user_ratings(T.ratings(spark, folder), more_than), RATING_COLUMNS)


def active_rated_movies(spark: SparkSession, folder: str, more_than: int = 80) -> DataFrame:
    """Catalog movies rated by active users, with the number of such users."""
    df = R.active_rated_movies(T.ratings(spark, folder), T.movies(spark, folder), more_than)
    return shape(df, "movie_id bigint, title string, genres string, n_active_users bigint")


def movie_user_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Movie-by-user rating matrix in long form."""
    return shape(R.movie_user_cells(T.ratings(spark, folder)),
                 "movie_id bigint, user_id bigint, rating double, n bigint")


def user_title_cells(spark: SparkSession, folder: str) -> DataFrame:
    """User-by-title rating matrix in long form."""
    df = R.user_title_cells(T.ratings(spark, folder), T.movies(spark, folder))
    return shape(df, "user_id bigint, title string, rating double, n bigint")


def movie_rating_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of ratings per catalog movie with known genres, also truncated."""
    df = R.movie_rating_totals(T.ratings(spark, folder), T.movies(spark, folder))
    return shape(df, "movie_id bigint, genres string, total double, total_int bigint, n_rows bigint")


def global_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the positive user-by-title cells."""
    df = R.global_mean_rating(T.ratings(spark, folder), T.movies(spark, folder))
    return shape(df, "mu double, n_cells bigint")


# ----------------------------------------------------------- catalog

def movies_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Tidy catalog: clean title, base title, release year and genre list."""
    return shape(catalog.movies_clean(T.movies(spark, folder)),
                 "movie_id bigint, title string, base_title string, year int, "
                 "genre_list array<string>")


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles held by more than one movie id."""
    return shape(catalog.duplicate_titles(T.movies(spark, folder)),
                 "title string, movie_ids array<bigint>, n_movies bigint, same_genres boolean")


def genre_multi_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form 0/1 genre features per movie."""
    return shape(catalog.genre_multi_hot(T.movies(spark, folder)),
                 "movie_id bigint, genre string, weight double")


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct genre names in order of first appearance."""
    return shape(catalog.genre_vocabulary(T.movies(spark, folder)), "genre string, ordinal int")


def genre_substring_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Substring-based genre flags, as a ``str.contains`` encoding produces."""
    return shape(catalog.genre_substring_flags(T.movies(spark, folder)),
                 "movie_id bigint, genre string, flag int")


def genre_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per pair of genres carried together."""
    return shape(catalog.genre_pair_counts(T.movies(spark, folder)),
                 "genre_a string, genre_b string, n bigint")


def movie_positions(spark: SparkSession, folder: str) -> DataFrame:
    """0-based catalog position of every movie in movie_id order."""
    return shape(catalog.movie_positions(T.movies(spark, folder)), "movie_id bigint, pos bigint")


# ----------------------------------------------------------- reports

def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie summary of current ratings."""
    df = stats.movie_rating_stats(T.ratings(spark, folder), T.movies(spark, folder))
    return shape(df, "movie_id bigint, title string, n bigint, mean double, min_rating double, "
                     "max_rating double, first_at timestamp_ntz, last_at timestamp_ntz")


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user summary of current ratings and raw activity."""
    return shape(stats.user_rating_stats(T.ratings(spark, folder)),
                 "user_id bigint, n bigint, mean double, first_at timestamp_ntz, "
                 "last_at timestamp_ntz, n_raw bigint")


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-genre movie count, rating count and mean rating."""
    df = stats.genre_rating_stats(T.ratings(spark, folder), T.movies(spark, folder))
    return shape(df, "genre string, n_movies bigint, n_ratings bigint, mean double")


def monthly_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly time series of rating activity."""
    return shape(stats.monthly_rating_counts(T.ratings(spark, folder)),
                 "month date, n_rows bigint, n_valid bigint, n_users bigint, mean double")


def release_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per release year movie count, rating count and mean rating."""
    df = stats.release_year_stats(T.ratings(spark, folder), T.movies(spark, folder))
    return shape(df, "year int, n_movies bigint, n_ratings bigint, mean double")


def top_movies_per_genre(spark: SparkSession, folder: str, min_ratings: int = 50) -> DataFrame:
    """The ten best-rated movies of each genre among well-rated ones."""
    df = stats.top_movies_per_genre(T.ratings(spark, folder), T.movies(spark, folder), min_ratings)
    return shape(df, "genre string, rank int, movie_id bigint, title string, n bigint, mean double")


def user_genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and genre: current ratings and their mean."""
    df = stats.user_genre_affinity(T.ratings(spark, folder), T.movies(spark, folder))
    return shape(df, "user_id bigint, genre string, n bigint, mean double")


def leave_last_out_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test split holding out each user's latest rating."""
    return shape(popularity.leave_last_out_split(T.ratings(spark, folder)),
                 RATING_COLUMNS + ", split string")


def popularity_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most popular unseen catalog movies per user."""
    df = popularity.popularity_recommend(T.ratings(spark, folder), T.movies(spark, folder))
    return shape(df, "user_id bigint, rank int, movie_id bigint, popularity bigint")


def popularity_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Hit rate of the popularity baseline on held-out latest ratings."""
    df = popularity.popularity_hit_rate(T.ratings(spark, folder), T.movies(spark, folder))
    return shape(df, "n_users bigint, hits bigint, hit_rate double")
