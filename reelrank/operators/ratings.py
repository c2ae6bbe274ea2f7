"""Cleaning and reshaping of the ratings table.

The ratings table is the large one: it grows with users, one movie can hold a
tenth of all rows and user activity is heavy-tailed. Every operator here
aggregates with partial (map-side) aggregation before any shuffle, and joins to
the catalog only after aggregating, so a hot movie or user never lands whole
in one task. Joins with the catalog are left to adaptive execution, which
broadcasts it only when its measured size is under the broadcast threshold and
otherwise splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import rating_known, rating_row_valid, rating_valid


# Ratings of one movie that a task joins with the catalog, at most about.
RATINGS_PER_TASK = 500_000


def join_catalog(rows: DataFrame, catalog: DataFrame, ratings: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` (user_id, movie_id, ...) joined with ``catalog`` by movie_id.

    ``rows`` come from ``ratings``. Movies with very many of these are dealt to several tasks by user,
    so that no task sorts and groups all rows of a popular one.
    """
    popular = F.broadcast(ratings.groupBy("movie_id").agg(F.ceil(F.count(F.lit(1)) / RATINGS_PER_TASK).cast("int").alias("_tasks"))
                          .where("_tasks > 1"))
    tasks = F.coalesce("_tasks", F.lit(1))
    dealt = rows.join(popular, "movie_id", "left").withColumn("_task", F.pmod(F.xxhash64("user_id"), tasks).cast("int")).drop("_tasks")
    copies = catalog.join(popular, "movie_id", "left").withColumn("_task", F.explode(F.sequence(F.lit(0), tasks - 1))).drop("_tasks")
    return dealt.join(copies, ["movie_id", "_task"], how).drop("_task")


# ------------------------------------------------------- current ratings

def latest_per_pair(rows: DataFrame, count_rows: bool = False) -> DataFrame:
    """Per (user_id, movie_id), the row with the latest rated_at, ties to the higher rating.

    ``max(struct(rated_at, rating))`` is order-independent and merges
    partially on the map side, so repeats and re-ratings shrink before the
    shuffle.
    """
    aggs = [F.max(F.struct("rated_at", "rating")).alias("latest")]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    out = rows.groupBy("user_id", "movie_id").agg(*aggs)
    cols = ["user_id", "movie_id", F.col("latest.rating").alias("rating"),
            F.col("latest.rated_at").alias("rated_at")]
    if count_rows:
        cols.append("n_rows")
    return out.select(*cols)


def current_ratings(ratings: DataFrame, count_rows: bool = False) -> DataFrame:
    """Latest valid rating per (user_id, movie_id).

    Valid rows have a rating in [0.5, 5.0] (not null, not NaN) and a known
    rated_at. Unknown movie ids are kept. With ``count_rows`` the number of
    valid rows of the pair is added as ``n_rows``.
    """
    return latest_per_pair(ratings.filter(rating_row_valid()), count_rows)


def ratings_as_of(ratings: DataFrame, as_of: str = "2010-01-01 00:00:00") -> DataFrame:
    """Each pair's latest valid rating as it stood at ``as_of`` (inclusive).

    The time filter is pushed into the Parquet scan, so rows after the moment
    are skipped by row-group statistics where possible.
    """
    moment = F.lit(as_of).cast("timestamp_ntz")
    return current_ratings(ratings.filter(F.col("rated_at") <= moment))


RATINGS_CURRENT_SQL = """
SELECT user_id, movie_id,
       arg_max(rating, (rated_at, rating)) AS rating,
       max(rated_at) AS rated_at,
       count(*) AS n_rows
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
  AND rated_at IS NOT NULL
GROUP BY user_id, movie_id
"""

RATINGS_AS_OF_SQL = """
SELECT user_id, movie_id,
       arg_max(rating, (rated_at, rating)) AS rating,
       max(rated_at) AS rated_at
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
  AND rated_at IS NOT NULL AND rated_at <= TIMESTAMP '2010-01-01 00:00:00'
GROUP BY user_id, movie_id
"""


# --------------------------------------------------------- data quality

def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per stored rating value; null and NaN each form one row."""
    return (ratings.groupBy(F.col("rating").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("valid", rating_valid("value")))


RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating AS value, count(*) AS n,
       coalesce(rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0, false) AS valid
FROM ratings GROUP BY rating
"""

QUALITY_ISSUES = ["rows", "null_rating", "nan_rating", "out_of_range_rating", "null_time",
                  "unknown_movie", "extra_copies", "repeated_pair"]


def rating_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows affected by each data defect; always all eight issues.

    Rows are first collapsed to distinct rows with a multiplicity (null equals
    null and NaN equals NaN when grouping), which is also what the copy count
    needs. Pair repeats and unknown movies are then counted on that smaller
    table.
    """
    distinct_rows = ratings.groupBy("user_id", "movie_id", "rating", "rated_at").agg(
        F.count(F.lit(1)).alias("c"))
    r = F.col("rating")

    def weighted(cond):
        return F.sum(F.when(cond, F.col("c")).otherwise(0))

    row_issues = distinct_rows.agg(
        F.sum("c").alias("rows"),
        weighted(r.isNull()).alias("null_rating"),
        weighted(r.isNotNull() & F.isnan(r)).alias("nan_rating"),
        weighted(rating_known(r) & ~r.between(0.5, 5.0)).alias("out_of_range_rating"),
        weighted(F.col("rated_at").isNull()).alias("null_time"),
        F.sum(F.col("c") - 1).alias("extra_copies"),
    )
    row_issues = row_issues.select(F.stack(
        F.lit(6), *[x for name in ["rows", "null_rating", "nan_rating", "out_of_range_rating",
                            "null_time", "extra_copies"]
             for x in (F.lit(name), F.col(name))]).alias("issue", "n"))
    unknown = (distinct_rows.join(movies.select("movie_id"), "movie_id", "left_anti")
               .agg(F.sum("c").alias("n"))
               .select(F.lit("unknown_movie").alias("issue"), "n"))
    pairs = (distinct_rows.groupBy("user_id", "movie_id").agg(F.sum("c").alias("c"))
             .agg(F.sum(F.col("c") - 1).alias("n"))
             .select(F.lit("repeated_pair").alias("issue"), "n"))
    out = row_issues.unionByName(unknown).unionByName(pairs)
    return out.select("issue", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


RATING_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM ratings)
SELECT 'rows' AS issue, count(*) AS n FROM r
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM r
UNION ALL SELECT 'nan_rating', count(*) FILTER (WHERE isnan(rating)) FROM r
UNION ALL SELECT 'out_of_range_rating',
    count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND (rating < 0.5 OR rating > 5.0)) FROM r
UNION ALL SELECT 'null_time', count(*) FILTER (WHERE rated_at IS NULL) FROM r
UNION ALL SELECT 'unknown_movie', count(*) FROM r WHERE movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'extra_copies', (SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r))
UNION ALL SELECT 'repeated_pair', (SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM r))
"""


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id missing from the catalog: rows, distinct users and time span."""
    orphans = ratings.join(movies.select("movie_id"), "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"))


ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""


# ------------------------------------------------------- training input

def first_ratings_cap(ratings: DataFrame, n: int = 100_000) -> DataFrame:
    """The first ``n`` rows ordered by user, movie, time (nulls first) and rating.

    Spark orders nulls first and NaN last in ascending order, as required.
    With a literal ``n`` this plans as a distributed top-n
    (``TakeOrderedAndProject``): each task keeps only its own first ``n``.
    """
    return ratings.orderBy(F.col("user_id").asc(), F.col("movie_id").asc(),
                           F.col("rated_at").asc_nulls_first(),
                           F.col("rating").asc_nulls_first()).limit(n)


FIRST_RATINGS_CAP_SQL = """
SELECT * FROM ratings
ORDER BY user_id, movie_id, rated_at NULLS FIRST,
         CASE WHEN isnan(rating) THEN 1 ELSE 0 END, rating NULLS FIRST
LIMIT 100000
"""


def user_row_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_user_rows"))


def active_users(ratings: DataFrame, more_than: int = 80) -> DataFrame:
    """Users with strictly more than ``more_than`` rows (every row counts)."""
    return user_row_counts(ratings).filter(F.col("n_user_rows") > more_than).select("user_id")


def active_user_ratings(ratings: DataFrame, more_than: int = 80) -> DataFrame:
    """Every ratings row of active users, unchanged and with repeats.

    Counting rows per user is a partial aggregate; the semi join then keeps
    the rows. A very active user shows up as a skewed join partition, which
    adaptive execution splits.
    """
    return ratings.join(active_users(ratings, more_than), "user_id", "left_semi")


ACTIVE_USER_RATINGS_SQL = """
SELECT * FROM ratings
WHERE user_id IN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) > 80)
"""


def active_rated_movies(ratings: DataFrame, movies: DataFrame, more_than: int = 80) -> DataFrame:
    """Catalog movies rated by an active user, with the number of such users."""
    pairs = (active_user_ratings(ratings, more_than)
             .select("movie_id", "user_id").distinct())
    counts = pairs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_active_users"))
    return movies.join(counts, "movie_id").select("movie_id", "title", "genres", "n_active_users")


ACTIVE_RATED_MOVIES_SQL = """
WITH a AS (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) > 80)
SELECT m.movie_id, m.title, m.genres, count(DISTINCT r.user_id) AS n_active_users
FROM ratings r JOIN a USING (user_id) JOIN movies m ON m.movie_id = r.movie_id
GROUP BY m.movie_id, m.title, m.genres
"""


def movie_user_cells(ratings: DataFrame) -> DataFrame:
    """Movie-by-user matrix in long form: mean and count of each pair's known ratings."""
    return (ratings.filter(rating_known())
            .groupBy("movie_id", "user_id")
            .agg(F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n")))


MOVIE_USER_CELLS_SQL = """
SELECT movie_id, user_id, avg(rating) AS rating, count(*) AS n
FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
GROUP BY movie_id, user_id
"""


def user_title_cells(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """User-by-title matrix in long form; movies sharing a title merge into one cell.

    Ratings are first reduced to (user, movie) sums and counts, so the join
    with the catalog carries one row per pair rather than one per rating.
    """
    per_pair = (ratings.filter(rating_known())
                .groupBy("user_id", "movie_id")
                .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c")))
    titled = join_catalog(per_pair, movies.filter(F.col("title").isNotNull()).select("movie_id", "title"), ratings)
    return (titled.groupBy("user_id", "title")
            .agg((F.sum("s") / F.sum("c")).alias("rating"), F.sum("c").alias("n")))


USER_TITLE_CELLS_SQL = """
SELECT r.user_id, m.title, avg(r.rating) AS rating, count(*) AS n
FROM ratings r JOIN movies m USING (movie_id)
WHERE m.title IS NOT NULL AND r.rating IS NOT NULL AND NOT isnan(r.rating)
GROUP BY r.user_id, m.title
"""


def global_mean_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean of the positive user-by-title cells (each cell weighs one) and their count."""
    cells = user_title_cells(ratings, movies).filter(F.col("rating") > 0)
    return cells.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n_cells"))


GLOBAL_MEAN_RATING_SQL = """
WITH c AS (
  SELECT r.user_id, m.title, avg(r.rating) AS rating
  FROM ratings r JOIN movies m USING (movie_id)
  WHERE m.title IS NOT NULL AND r.rating IS NOT NULL AND NOT isnan(r.rating)
  GROUP BY r.user_id, m.title)
SELECT avg(rating) AS mu, count(*) AS n_cells FROM c WHERE rating > 0
"""


def movie_rating_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalog movie with known genres: the sum of its known ratings, truncated too.

    Every ratings row counts (repeats and out-of-range values included); null
    and NaN ratings add nothing to the total but count in ``n_rows``. Ratings
    are summed per movie before the join, so a movie holding a tenth of all
    rows is pre-aggregated on the map side.
    """
    per_movie = ratings.groupBy("movie_id").agg(
        F.coalesce(F.sum(F.when(rating_known(), F.col("rating"))), F.lit(0.0)).alias("total"),
        F.count(F.lit(1)).alias("n_rows"))
    known = movies.filter(F.col("genres").isNotNull()).select("movie_id", "genres")
    return known.join(per_movie, "movie_id").select(
        "movie_id", "genres", "total", F.col("total").cast("long").alias("total_int"), "n_rows")


MOVIE_RATING_TOTALS_SQL = """
SELECT m.movie_id, m.genres,
       coalesce(sum(r.rating) FILTER (WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)), 0.0) AS total,
       trunc(coalesce(sum(r.rating) FILTER (WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)), 0.0))::BIGINT
         AS total_int,
       count(*) AS n_rows
FROM ratings r JOIN movies m USING (movie_id)
WHERE m.genres IS NOT NULL
GROUP BY m.movie_id, m.genres
"""
