"""Neighbour recommenders composed from the search primitives.

* genre sets: cosine of multi-hot genre vectors, |A n B| / sqrt(|A| |B|);
* TF-IDF of genre text: cosine or sigmoid kernel tanh(dot / V + 1);
* rating vectors: cosine of active users' mean ratings;
* co-rating counts: users who rated both movies.

Ranks order by the score rounded to 9 decimals descending, then movie_id.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import display_score, genre_list, genre_set_key, rank_score, rating_known
from reelrank.operators import neighbors as nb
from reelrank.operators.catalog import movie_positions
from reelrank.operators.text import fit_tfidf
from reelrank.session import written


# ---------------------------------------------------------------- genres

def genre_members(movies: DataFrame) -> DataFrame:
    """(item_id, key): each catalog movie with its canonical genre-set key."""
    return movies.select(F.col("movie_id").alias("item_id"), genre_set_key("genres").alias("key"))


def genre_key_features(members: DataFrame) -> DataFrame:
    """(key, feature, weight) of genre sets as vectors of length 1, whose products are |A n B| / sqrt(|A| |B|)."""
    names = members.select("key").distinct().select("key", F.filter(F.split("key", "[|]"), lambda g: g != "").alias("names"))
    return names.select("key", F.explode("names").alias("feature"), (1.0 / F.sqrt(F.size("names"))).alias("weight"))


def genre_key_top(members: DataFrame, query_keys: DataFrame, depth: int) -> DataFrame:
    """Per query key its best ``depth`` movies by genre-set cosine."""
    pairs = nb.best_key_pairs(genre_key_features(members), members, query_keys, depth)
    return nb.key_top_candidates(members, pairs, query_keys, depth)


def _materialised(df: DataFrame) -> DataFrame:
    """Inputs read by several stages are written once to the shared work folder."""
    return written(df, "movie-vectors")


def genre_neighbors_all(movies: DataFrame, k: int = 10) -> DataFrame:
    """Every catalog movie's k most genre-similar other movies: (movie_id, rank, neighbor_id, score)."""
    members = _materialised(genre_members(movies))
    top = genre_key_top(members, members.select("key"), k + 1)
    return nb.expand_to_items(members, top, k).withColumnRenamed("item_id", "movie_id")


def _genre_query_neighbors(movies: DataFrame, resolved: DataFrame, k: int) -> DataFrame:
    """``resolved`` is (query_id, item_id) of queries already tied to a catalog movie."""
    members = _materialised(genre_members(movies))
    q = resolved.join(members, "item_id")
    top = genre_key_top(members, q.select("key"), k + 1)
    return nb.expand_to_queries(q, top, k)


def genre_knn_recommend(movies: DataFrame, id_queries: DataFrame, k: int = 10) -> DataFrame:
    """Per movie-id query, the k catalog movies with the most similar genre sets."""
    resolved = id_queries.select("query_id", F.col("movie_ref").alias("item_id")).filter(
        F.col("item_id").isNotNull())
    res = _genre_query_neighbors(movies, resolved, k)
    return (res.join(movies.select(F.col("movie_id").alias("neighbor_id"), "title", "genres"),
                     "neighbor_id")
            .select("query_id", "rank", F.col("neighbor_id").alias("movie_id"), "title", "genres",
                    "score"))


def genre_knn_by_position(movies: DataFrame, id_queries: DataFrame, k: int = 10) -> DataFrame:
    """Genre neighbours for queries whose numbers are 0-based catalog positions."""
    pos = movie_positions(movies)
    resolved = id_queries.join(pos, id_queries["movie_ref"] == pos["pos"]).select(
        "query_id", F.col("movie_id").alias("item_id"))
    res = _genre_query_neighbors(movies, resolved, k)
    return res.select("query_id", F.col("item_id").alias("query_movie_id"), "rank",
                      F.col("neighbor_id").alias("movie_id"), "score")


# ---------------------------------------------------------------- TF-IDF

def tfidf_members(corpus: DataFrame) -> DataFrame:
    return corpus.select(F.col("movie_id").alias("item_id"), F.col("genres").alias("key"))


def tfidf_key_top(corpus: DataFrame, members: DataFrame, query_keys: DataFrame, depth: int,
                  kernel: str = "cosine", eligible=None) -> DataFrame:
    """Per query key its best ``depth`` corpus movies by TF-IDF cosine or sigmoid kernel."""
    model = fit_tfidf(corpus)
    feats = _materialised(model.weights.select(F.col("genres").alias("key"), F.col("term").alias("feature"),
                                               "weight"))
    v = float(max(model.n_terms, 1))
    kernel, zero = (None, 0.0) if kernel == "cosine" else (lambda dots: np.tanh(dots / v + 1.0), math.tanh(1.0))
    scores = nb.best_key_pairs(feats, members if eligible is None else members.filter(eligible), query_keys, depth, kernel)
    return nb.key_top_candidates(members, scores, query_keys, depth, zero, eligible)


def tfidf_neighbors_all(corpus: DataFrame, k: int = 10) -> DataFrame:
    """Every corpus movie's k most TF-IDF-cosine-similar corpus movies."""
    corpus = _materialised(corpus)
    members = tfidf_members(corpus)
    top = tfidf_key_top(corpus, members, members.select("key"), k + 1)
    return nb.expand_to_items(members, top, k).withColumnRenamed("item_id", "movie_id")


def match_base_titles(corpus: DataFrame, title_queries: DataFrame) -> DataFrame:
    """(query_id, item_id): the lowest corpus movie whose base title equals the query exactly."""
    bases = (corpus.filter(F.col("base_title").isNotNull())
             .groupBy("base_title").agg(F.min("movie_id").alias("item_id")))
    q = title_queries.filter(F.col("query").isNotNull() & (F.col("query") != ""))
    return q.join(bases, q["query"] == bases["base_title"]).select("query_id", "item_id")


def tfidf_recommend(corpus: DataFrame, title_queries: DataFrame, kernel: str = "cosine",
                    k: int = 7, materialise: bool = True) -> DataFrame:
    """Per title query, the k corpus movies most similar to the matched one.

    Returns (query_id, rank, movie_id, title, score) with the score rounded
    half to even to 6 decimals. Pass ``materialise=False`` for a corpus that
    is already materialised.
    """
    if materialise:
        corpus = _materialised(corpus)
    members = tfidf_members(corpus)
    q = match_base_titles(corpus, title_queries).join(members, "item_id")
    top = tfidf_key_top(corpus, members, q.select("key"), k + 1, kernel)
    res = nb.expand_to_queries(q, top, k)
    return (res.join(corpus.select(F.col("movie_id").alias("neighbor_id"), "title"), "neighbor_id")
            .select("query_id", "rank", F.col("neighbor_id").alias("movie_id"), "title",
                    display_score("score").alias("score")))


def tfidf_cosine_reference_slice(corpus: DataFrame, title_queries: DataFrame, cap: int = 15951,
                                 offset: int = 2, k: int = 7) -> DataFrame:
    """The TF-IDF cosine list in the legacy printed layout.

    The full ranking includes the matched movie. Its first entry is dropped,
    then only movies at corpus positions below ``cap`` stay; of those,
    ``offset - 1`` are skipped and the next ``k`` returned as ranks 1..k.
    """
    corpus = _materialised(corpus)
    pos = movie_positions(corpus.select("movie_id")).withColumnRenamed("movie_id", "item_id")
    members = _materialised(tfidf_members(corpus).join(pos, "item_id"))
    q = match_base_titles(corpus, title_queries).join(members.select("item_id", "key"), "item_id")
    first = (tfidf_key_top(corpus, members, q.select("key"), 1)
             .select("key", F.col("item_id").alias("first_id")))
    depth = offset + k + 1
    elig = tfidf_key_top(corpus, members, q.select("key"), depth, eligible=F.col("pos") < cap)
    kept = (elig.join(first, "key").filter(F.col("item_id") != F.col("first_id"))
            .drop("first_id"))
    from pyspark.sql import Window
    w = Window.partitionBy("key").orderBy("rank")
    kept = kept.withColumn("r2", F.row_number().over(w)).filter(
        (F.col("r2") >= offset) & (F.col("r2") < offset + k))
    res = q.select("query_id", "key").join(kept, "key").select(
        "query_id", (F.col("r2") - offset + 1).cast("int").alias("rank"), "item_id", "score")
    return (res.join(corpus.select(F.col("movie_id").alias("item_id"), "title"), "item_id")
            .select("query_id", "rank", F.col("item_id").alias("movie_id"), "title",
                    display_score("score").alias("score")))


def tfidf_sigmoid_reference_slice(corpus: DataFrame, title_queries: DataFrame, skip: int = 2, k: int = 7) -> DataFrame:
    """Places ``skip + 1`` to ``skip + k`` of the sigmoid ranking that includes the matched movie itself."""
    corpus = _materialised(corpus)
    members = tfidf_members(corpus)
    q = match_base_titles(corpus, title_queries).join(members, "item_id").select("query_id", "key")
    top = tfidf_key_top(corpus, members, q.select("key"), skip + k, "sigmoid").filter(F.col("rank") > skip)
    return (q.join(top, "key").join(corpus.select(F.col("movie_id").alias("item_id"), "title"), "item_id")
            .select("query_id", (F.col("rank") - skip).alias("rank"), F.col("item_id").alias("movie_id"), "title",
                    display_score("score").alias("score")))


# --------------------------------------------------------------- ratings

def active_rating_cells(ratings: DataFrame, more_than: int = 80) -> DataFrame:
    """(movie_id, user_id, value): active users' mean known rating of each movie.

    Null and NaN ratings are dropped first; active users have more than
    ``more_than`` remaining rows.
    """
    known = ratings.filter(rating_known())
    active = (known.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
              .filter(F.col("c") > more_than).select("user_id"))
    return (known.join(active, "user_id", "left_semi")
            .groupBy("movie_id", "user_id").agg(F.avg("rating").alias("value")))


def rating_neighbors_all(ratings: DataFrame, k: int = 10, more_than: int = 80) -> DataFrame:
    """Every movie with a rating vector: its k nearest movies by cosine."""
    cells = _materialised(active_rating_cells(ratings, more_than))
    return nb.nearest_items(cells, k).select(F.col("a").alias("movie_id"), "rank", F.col("b").alias("neighbor_id"), "score")


def rating_knn_for_movies(ratings: DataFrame, query_movies: DataFrame, k: int = 10,
                          more_than: int = 80, cells: DataFrame | None = None) -> DataFrame:
    """Rating-vector neighbours of the given movies: (a, rank, b, score).

    Only pairs with a query movie are scored, so the work grows with the
    queries, not with all pairs of movies. ``cells`` can pass already computed
    active-user cells.
    """
    if cells is None:
        cells = _materialised(active_rating_cells(ratings, more_than))
    return nb.nearest_items(cells, k, query_movies)


def co_rated_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Per movie, the k other movies most often rated by the same users."""
    cells = _materialised(ratings.filter(rating_known()).select("movie_id", "user_id").distinct()
                          .withColumn("value", F.lit(1.0)))
    top = nb.top_k_counts(nb.best_shared_sums(cells, k).select("a", "b", F.col("score").cast("long").alias("n")), k)
    return top.select(F.col("a").alias("movie_id"), "rank", F.col("b").alias("other_id"),
                      F.col("n").alias("n_users"))


def item_based_recommend(lists: DataFrame, current: DataFrame, rated: DataFrame, movies: DataFrame, k: int = 10,
                         liked_above: float = 3.5) -> DataFrame:
    """Per user, the k unrated catalog movies nearest to the movies that the user liked.

    ``lists`` are neighbour lists (movie_id, rank, neighbor_id, score). A
    movie's score for a user is the sum of its scores in the lists of the
    movies that the user rates above ``liked_above`` in ``current``. ``rated`` has
    the pairs to leave out. A movie's list travels as two short arrays, so the
    join makes one row for each liked movie, and adaptive execution can split
    the likes of a popular one among tasks. These rows and the pairs to leave out
    are shuffled once, by user; summing, leaving out and ranking follow in place.
    """
    near = (lists.where(F.col("score") != 0).join(movies.select(F.col("movie_id").alias("neighbor_id")), "neighbor_id", "left_semi")
            .groupBy("movie_id").agg(F.collect_list(F.struct("neighbor_id", "score")).alias("near"))
            .select("movie_id", F.col("near.neighbor_id").alias("ids"), F.col("near.score").alias("scores")))
    liked = current.where(F.col("rating") > liked_above).select("user_id", "movie_id")
    # A pair to leave out comes without a score.
    left_out = rated.where("user_id is not null").select("user_id", F.array("movie_id").alias("ids"), F.array(F.lit(None).cast("double")).alias("scores"))
    both = liked.join(near, "movie_id").select("user_id", "ids", "scores").unionByName(left_out)
    # Few bytes make many scores, so the rows are dealt to all tasks whatever their size.
    both = both.repartition(int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id")
    unrated = (both.select("user_id", F.inline(F.arrays_zip(F.col("ids").alias("movie_id"), F.col("scores").alias("score"))))
               .groupBy("user_id", "movie_id").agg(F.sum("score").alias("score"), F.count_if(F.col("score").isNull()).alias("rated"))
               .where("rated = 0 and score > 0"))
    order = Window.partitionBy("user_id").orderBy(rank_score("score").desc(), "movie_id")
    return unrated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "movie_id", "score")


def suggest_missing_genres(movies: DataFrame, ratings: DataFrame, k: int = 10, more_than: int = 80) -> DataFrame:
    """Genres for catalog movies that have none, from the k movies with genres that are rated most alike.

    Returns ``(movie_id, genre, title, share)``; ``share`` is the part of the
    neighbours' cosines that belongs to those with the genre. Only movies
    without genres are scored on the left of the user join.
    """
    listed = movies.select("movie_id", "title", genre_list("genres").alias("names"))
    bare, known = listed.where(F.size("names") == 0), listed.where(F.size("names") > 0)
    cells = _materialised(active_rating_cells(ratings, more_than).join(movies.select("movie_id"), "movie_id", "left_semi"))
    pairs = (nb.cosine_item_pairs(cells, bare.select("movie_id")).where(rank_score("score") > 0)
             .join(known.select(F.col("movie_id").alias("b")), "b", "left_semi"))
    own = Window.partitionBy("a")
    near = (pairs.withColumn("place", F.row_number().over(own.orderBy(rank_score("score").desc(), "b"))).where(F.col("place") <= k)
            .withColumn("share", F.col("score") / F.sum("score").over(own)))
    shares = (near.join(known.select(F.col("movie_id").alias("b"), "names"), "b")
              .select(F.col("a").alias("movie_id"), F.explode("names").alias("genre"), "share")
              .groupBy("movie_id", "genre").agg(F.sum("share").alias("share")))
    return shares.join(bare.select("movie_id", "title"), "movie_id").select("movie_id", "genre", "title", "share")
