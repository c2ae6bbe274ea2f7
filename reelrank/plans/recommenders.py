"""Recommender jobs: TF-IDF, genre, rating and co-rating neighbours, and title lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import evaluation, matching, similar_movies as sm, text
from reelrank.operators.ratings import current_ratings
from reelrank.plans.shape import shape
from reelrank.sources import tables as T

RANKED = "query_id bigint, rank int, movie_id bigint, title string, score double"
NEIGHBORS = "movie_id bigint, rank int, neighbor_id bigint, score double"


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return text.tfidf_corpus(T.ratings(spark, folder), T.movies(spark, folder))


# ----------------------------------------------------------- TF-IDF corpus

def tfidf_catalog_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated, rated catalog indexed by the TF-IDF recommenders."""
    return shape(_corpus(spark, folder),
                 "movie_id bigint, title string, base_title string, genres string, total_int bigint")


def genre_combination_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus movies per exact genres string, most frequent first."""
    return shape(text.genre_combination_counts(_corpus(spark, folder)),
                 "genres string, n bigint, rank int")


def genre_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram and bigram counts of each corpus movie's genre text."""
    return shape(text.genre_term_counts(_corpus(spark, folder)),
                 "movie_id bigint, term string, tf bigint")


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-length TF-IDF weights of genre terms per corpus movie."""
    return shape(text.tfidf_weights(_corpus(spark, folder)),
                 "movie_id bigint, term string, weight double")


def tfidf_cosine_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Seven TF-IDF cosine neighbours per title query."""
    df = sm.tfidf_recommend(_corpus(spark, folder), T.title_queries(spark, folder), "cosine")
    return shape(df, RANKED)


def tfidf_sigmoid_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Seven TF-IDF sigmoid-kernel neighbours per title query."""
    df = sm.tfidf_recommend(_corpus(spark, folder), T.title_queries(spark, folder), "sigmoid")
    return shape(df, RANKED)


def tfidf_cosine_reference_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The TF-IDF cosine list in the legacy printed layout (ranks 3 to 9, capped by position)."""
    df = sm.tfidf_cosine_reference_slice(_corpus(spark, folder), T.title_queries(spark, folder))
    return shape(df, RANKED)


def tfidf_neighbors_all(spark: SparkSession, folder: str) -> DataFrame:
    """Ten TF-IDF cosine neighbours of every corpus movie."""
    return shape(sm.tfidf_neighbors_all(_corpus(spark, folder)), NEIGHBORS)


# ------------------------------------------------------------- genre sets

def genre_knn_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Ten genre-set neighbours per movie-id query."""
    df = sm.genre_knn_recommend(T.movies(spark, folder), T.id_queries(spark, folder))
    return shape(df, "query_id bigint, rank int, movie_id bigint, title string, genres string, "
                     "score double")


def genre_knn_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Genre-set neighbours for queries given as catalog positions."""
    df = sm.genre_knn_by_position(T.movies(spark, folder), T.id_queries(spark, folder))
    return shape(df, "query_id bigint, query_movie_id bigint, rank int, movie_id bigint, score double")


def genre_neighbors_all(spark: SparkSession, folder: str) -> DataFrame:
    """Ten genre-set neighbours of every catalog movie."""
    return shape(sm.genre_neighbors_all(T.movies(spark, folder)), NEIGHBORS)


# ---------------------------------------------------------------- ratings

def rating_neighbors_all(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rating-vector neighbours of every movie rated by active users."""
    return shape(sm.rating_neighbors_all(T.ratings(spark, folder)), NEIGHBORS)


def item_based_user_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unrated movies per user, nearest by rating vectors to the movies that the user rated well."""
    ratings = T.ratings(spark, folder)
    df = sm.item_based_recommend(sm.rating_neighbors_all(ratings), current_ratings(ratings), ratings, T.movies(spark, folder))
    return shape(df, "user_id bigint, rank int, movie_id bigint, score double")


def suggest_missing_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genres for catalog movies without any, from the ten movies rated most alike."""
    return shape(sm.suggest_missing_genres(T.movies(spark, folder), T.ratings(spark, folder)),
                 "movie_id bigint, genre string, title string, share double")


def compare_recommenders(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how high each kind of recommender lists the movie that a user rated next."""
    return shape(evaluation.compare_recommenders(T.ratings(spark, folder), T.movies(spark, folder)),
                 "method string, n_users bigint, hits bigint, hit_rate double, mrr double")


def co_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Ten movies most often co-rated with each movie."""
    return shape(sm.co_rated_movies(T.ratings(spark, folder)),
                 "movie_id bigint, rank int, other_id bigint, n_users bigint")


def rating_knn_recommend_frames(movies: DataFrame, ratings: DataFrame,
                                title_queries: DataFrame, k: int = 10,
                                more_than: int = 80) -> DataFrame:
    """Fuzzy-match each title query, then list the match's rating-vector neighbours."""
    matched = matching.title_match(movies, title_queries).select(
        "query_id", F.col("movie_id").alias("matched_movie_id")).checkpoint(eager=True)
    top = sm.rating_knn_for_movies(ratings, matched.select(F.col("matched_movie_id").alias("movie_id")),
                                   k, more_than)
    res = matched.join(top, matched["matched_movie_id"] == top["a"])
    return (res.join(movies.select(F.col("movie_id").alias("b"), "title"), "b", "left")
            .select("query_id", "matched_movie_id", "rank", F.col("b").alias("movie_id"), "title",
                    "score"))


def rating_knn_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Best-matching movie per loosely typed title and its ten rating neighbours."""
    df = rating_knn_recommend_frames(T.movies(spark, folder), T.ratings(spark, folder),
                                     T.title_queries(spark, folder))
    return shape(df, "query_id bigint, matched_movie_id bigint, rank int, movie_id bigint, "
                     "title string, score double")


def rating_knn_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rating neighbours of each queried movie id."""
    queries = T.id_queries(spark, folder).filter(F.col("movie_ref").isNotNull())
    top = sm.rating_knn_for_movies(T.ratings(spark, folder), queries.select(F.col("movie_ref").alias("movie_id")))
    titles = T.movies(spark, folder).select(F.col("movie_id").alias("b"), "title")
    df = (queries.join(top, queries["movie_ref"] == top["a"]).join(titles, "b", "left")
          .select("query_id", "rank", F.col("b").alias("movie_id"), "title", "score"))
    return shape(df, "query_id bigint, rank int, movie_id bigint, title string, score double")


def tfidf_sigmoid_reference_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The sigmoid list in the legacy printed layout: places three to nine, the matched movie included."""
    df = sm.tfidf_sigmoid_reference_slice(_corpus(spark, folder), T.title_queries(spark, folder))
    return shape(df, "query_id bigint, rank int, movie_id bigint, title string, score double")


# ----------------------------------------------------------------- titles

def title_match(spark: SparkSession, folder: str) -> DataFrame:
    """Best catalog movie per loosely typed title query."""
    df = matching.title_match(T.movies(spark, folder), T.title_queries(spark, folder))
    return shape(df, "query_id bigint, movie_id bigint, title string, score double")


def exact_title_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movie whose base title equals each query exactly."""
    df = matching.exact_title_lookup(T.movies(spark, folder), T.title_queries(spark, folder))
    return shape(df, "query_id bigint, query string, movie_id bigint, title string, n_matches bigint")


def id_query_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows for each movie-id query."""
    df = matching.id_query_lookup(T.movies(spark, folder), T.id_queries(spark, folder))
    return shape(df, "query_id bigint, movie_ref bigint, movie_id bigint, title string, "
                     "genres string, found boolean")


def near_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of catalog movies with nearly identical normalised titles."""
    return shape(matching.near_duplicate_titles(T.movies(spark, folder)),
                 "movie_id_a bigint, movie_id_b bigint, score double")


# ------------------------------------------------------------ all methods

def recommend_all_frames(movies: DataFrame, ratings: DataFrame, title_queries: DataFrame,
                         id_queries: DataFrame) -> DataFrame:
    """Union of the four neighbour recommenders, each row tagged with its method."""
    from reelrank.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(movies.sparkSession)
    corpus = text.tfidf_corpus(ratings, movies).checkpoint(eager=True)
    cols = ["query_id", "rank", "movie_id", "title", "score"]
    parts = [
        ("tfidf_cosine", sm.tfidf_recommend(corpus, title_queries, "cosine", materialise=False)),
        ("tfidf_sigmoid", sm.tfidf_recommend(corpus, title_queries, "sigmoid", materialise=False)),
        ("genre_knn", sm.genre_knn_recommend(movies, id_queries)),
        ("rating_knn", rating_knn_recommend_frames(movies, ratings, title_queries)),
    ]
    out = None
    for method, df in parts:
        tagged = df.select(F.lit(method).alias("method"), *cols)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def recommend_all_queries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Answer both query batches with all four recommenders and write one result table.

    The table is written as Parquet partitioned by method, replacing any
    earlier run's output in ``out_dir`` (a fresh folder below the checkpoint
    folder by default), and read back.
    """
    from reelrank.session import new_work_dir
    out_dir = out_dir or new_work_dir(spark, "recommendations")
    df = recommend_all_frames(T.movies(spark, folder), T.ratings(spark, folder),
                              T.title_queries(spark, folder), T.id_queries(spark, folder))
    shaped = shape(df, "method string, " + RANKED)
    shaped.write.mode("overwrite").partitionBy("method").parquet(out_dir)
    return shape(spark.read.parquet(out_dir), "method string, " + RANKED)
