"""Neighbour recommenders agree with all-pairs brute force on small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

import brute
from compare import assert_same_rows, spark_rows
from reelrank.operators import neighbors as nb
from reelrank.operators import similar_movies as sm
from reelrank.plans import recommenders as rc


@pytest.fixture(params=["small", "odd"])
def folder(request, sf_small, sf_odd):
    return sf_small if request.param == "small" else sf_odd


def test_genre_neighbors_all(spark, folder):
    movies = brute.load(folder, "movies")
    want = brute.genre_neighbors(movies)
    assert_same_rows(spark_rows(rc.genre_neighbors_all(spark, folder)), want)


def test_genre_knn_recommend(spark, folder):
    movies = brute.load(folder, "movies")
    queries = brute.load(folder, "id_queries")
    ids, simm = brute.genre_matrix(movies)
    row = {int(i): r for r, i in enumerate(ids)}
    info = {int(m): (t, g) for m, t, g in zip(movies.movie_id, movies.title, movies.genres)}
    want = []
    for qid, ref in zip(queries.query_id, queries.movie_ref):
        if ref is None or np.isnan(ref) or int(ref) not in row:
            continue
        ref = int(ref)
        for rank, (nid, s) in enumerate(brute.rank_lists(ids, simm[row[ref]], ref, 10), 1):
            want.append((int(qid), rank, nid, info[nid][0], info[nid][1], s))
    assert_same_rows(spark_rows(rc.genre_knn_recommend(spark, folder)), want)


def test_genre_knn_by_position(spark, folder):
    movies = brute.load(folder, "movies").sort_values("movie_id")
    queries = brute.load(folder, "id_queries")
    ids, simm = brute.genre_matrix(movies)
    want = []
    for qid, ref in zip(queries.query_id, queries.movie_ref):
        if ref is None or np.isnan(ref) or int(ref) < 0 or int(ref) >= len(ids):
            continue
        mid = int(ids[int(ref)])
        for rank, (nid, s) in enumerate(brute.rank_lists(ids, simm[int(ref)], mid, 10), 1):
            want.append((int(qid), mid, rank, nid, s))
    assert_same_rows(spark_rows(rc.genre_knn_by_position(spark, folder)), want)


def test_tfidf_weights(spark, folder):
    corpus = brute.tfidf_corpus(brute.load(folder, "movies"), brute.load(folder, "ratings"))
    ids, w, _, vocab = brute.tfidf_matrix(corpus)
    want = [(int(ids[r]), vocab[c], float(w[r, c])) for r, c in zip(*np.nonzero(w))]
    assert_same_rows(spark_rows(rc.tfidf_weights(spark, folder)), want)


@pytest.mark.parametrize("kernel", ["cosine", "sigmoid"])
def test_tfidf_recommend(spark, folder, kernel):
    movies, ratings = brute.load(folder, "movies"), brute.load(folder, "ratings")
    queries = brute.load(folder, "title_queries")
    want = brute.tfidf_recommend(movies, ratings, queries, kernel)
    job = rc.tfidf_cosine_recommend if kernel == "cosine" else rc.tfidf_sigmoid_recommend
    assert_same_rows(spark_rows(job(spark, folder)), want)


def test_tfidf_neighbors_all(spark, folder):
    corpus = brute.tfidf_corpus(brute.load(folder, "movies"), brute.load(folder, "ratings"))
    ids, w, _, _ = brute.tfidf_matrix(corpus)
    simm = w @ w.T
    want = []
    for r, mid in enumerate(ids):
        for rank, (nid, s) in enumerate(brute.rank_lists(ids, simm[r], mid, 10), 1):
            want.append((int(mid), rank, nid, s))
    assert_same_rows(spark_rows(rc.tfidf_neighbors_all(spark, folder)), want)


def test_tfidf_reference_slice(spark, folder):
    movies, ratings = brute.load(folder, "movies"), brute.load(folder, "ratings")
    queries = brute.load(folder, "title_queries")
    corpus = brute.tfidf_corpus(movies, ratings)
    ids, w, _, _ = brute.tfidf_matrix(corpus)
    simm = w @ w.T
    pos = {int(i): p for p, i in enumerate(sorted(int(x) for x in ids))}
    row = {int(i): r for r, i in enumerate(ids)}
    titles = dict(zip(corpus["movie_id"], corpus["title"]))
    want = []
    for qid, mid in brute.match_queries(corpus, queries):
        full = brute.rank_lists(ids, simm[row[mid]], mid, len(ids), exclude=False)
        rest = [x for x in full[1:] if pos[x[0]] < 15951]
        for rank, (nid, s) in enumerate(rest[1:8], 1):
            want.append((qid, rank, nid, titles[nid], round(s, 6)))
    assert_same_rows(spark_rows(rc.tfidf_cosine_reference_slice(spark, folder)), want)


def test_tfidf_sigmoid_reference_slice(spark, folder):
    corpus = brute.tfidf_corpus(brute.load(folder, "movies"), brute.load(folder, "ratings"))
    ids, w, n_terms, _ = brute.tfidf_matrix(corpus)
    row = {int(i): r for r, i in enumerate(ids)}
    titles = dict(zip(corpus["movie_id"], corpus["title"]))
    want = []
    for qid, mid in brute.match_queries(corpus, brute.load(folder, "title_queries")):
        full = brute.rank_lists(ids, np.tanh(w @ w[row[mid]] / n_terms + 1), mid, 9, exclude=False)
        want += [(qid, rank, nid, titles[nid], round(s, 6)) for rank, (nid, s) in enumerate(full[2:], 1)]
    assert_same_rows(spark_rows(rc.tfidf_sigmoid_reference_slice(spark, folder)), want)


def test_rating_knn_by_id(spark, folder):
    ids, simm = brute.rating_sim(brute.load(folder, "ratings"))
    row = {int(i): r for r, i in enumerate(ids)}
    movies = brute.load(folder, "movies")
    titles = dict(zip(movies["movie_id"], movies["title"]))
    want = []
    for qid, ref in brute.load(folder, "id_queries").itertuples(index=False):
        if ref in row:
            want += [(int(qid), rank, nid, titles.get(nid), s)
                     for rank, (nid, s) in enumerate(brute.rank_lists(ids, simm[row[ref]], int(ref), 10), 1)]
    assert want
    assert_same_rows(spark_rows(rc.rating_knn_by_id(spark, folder)), want)


def test_rating_neighbors_all(spark, folder):
    ids, simm = brute.rating_sim(brute.load(folder, "ratings"))
    want = []
    for r, mid in enumerate(ids):
        for rank, (nid, s) in enumerate(brute.rank_lists(ids, simm[r], mid, 10), 1):
            want.append((int(mid), rank, nid, s))
    assert_same_rows(spark_rows(rc.rating_neighbors_all(spark, folder)), want)


def test_co_rated_movies(spark, folder):
    r = brute.load(folder, "ratings")
    r = r[r["rating"].notna() & ~np.isnan(r["rating"].astype(float))]
    pairs = r[["user_id", "movie_id"]].drop_duplicates()
    j = pairs.merge(pairs, on="user_id")
    j = j[j.movie_id_x != j.movie_id_y]
    n = j.groupby(["movie_id_x", "movie_id_y"]).size().reset_index(name="n")
    n = n.sort_values(["movie_id_x", "n", "movie_id_y"], ascending=[True, False, True])
    n["rank"] = n.groupby("movie_id_x").cumcount() + 1
    n = n[n["rank"] <= 10]
    want = [(int(a), int(k), int(b), int(c)) for a, b, c, k in n.itertuples(index=False)]
    assert_same_rows(spark_rows(rc.co_rated_movies(spark, folder)), want)


def test_item_based_user_recommend(spark, folder):
    movies, ratings = brute.load(folder, "movies"), brute.load(folder, "ratings")
    ids, cosine = brute.rating_sim(ratings)
    lists = {int(i): [b for b, _ in brute.rank_lists(ids, cosine[row], i, 10)] for row, i in enumerate(ids)}
    at, catalog = {int(i): row for row, i in enumerate(ids)}, set(movies.movie_id)
    seen, latest = {}, {}
    for user, movie, rating, time in zip(ratings.user_id, ratings.movie_id, ratings.rating, ratings.rated_at):
        seen.setdefault(user, set()).add(movie)
        if 0.5 <= rating <= 5 and str(time) != "NaT":
            latest[user, movie] = max(latest.get((user, movie), (time, rating)), (time, rating))
    scores = {}
    for (user, movie), (_, rating) in latest.items():
        for near in lists.get(movie, []) if rating > 3.5 else []:
            if near in catalog and near not in seen[user]:
                scores.setdefault(user, {}).setdefault(near, []).append(cosine[at[movie], at[near]])
    want = []
    for user, near in scores.items():
        best = sorted((-round(sum(x), 9), i) for i, x in near.items() if sum(x) > 0)[:10]
        want += [(int(user), rank, int(i), -score) for rank, (score, i) in enumerate(best, 1)]
    assert_same_rows(spark_rows(rc.item_based_user_recommend(spark, folder)), want)


def test_infinite_ratings_count_as_unknown(spark):
    rows = [(user, movie, 4.0) for user in range(3) for movie in range(5)]
    odd = spark.createDataFrame([*rows, (0, 1, float("inf")), (1, 2, float("-inf"))], "user_id long, movie_id long, rating double")
    plain = spark.createDataFrame(rows, odd.schema)
    assert_same_rows(spark_rows(sm.rating_neighbors_all(odd, 3, more_than=2)), spark_rows(sm.rating_neighbors_all(plain, 3, more_than=2)))


@pytest.mark.parametrize("depth", [1, 4])
def test_only_the_best_pairs_of_keys_leave_a_task(spark, depth):
    draw = random.Random(3)
    keys = {f"k{i}": draw.sample("abcdefgh", draw.randrange(0, 5)) for i in range(60)}
    features = spark.createDataFrame([(key, name, len(names) ** -0.5) for key, names in keys.items() for name in names], "key string, feature string, weight double")
    members = spark.createDataFrame([(1000 - i, key) for i, key in enumerate(keys)], "item_id bigint, key string")
    want = set()
    for a, of in keys.items():
        found = [(-round(len({*of} & {*names}) / (len(of) * len(names)) ** 0.5, 9), 1000 - i, key) for i, (key, names) in enumerate(keys.items()) if {*of} & {*names}]
        want |= {(a, key, -score) for score, _, key in sorted(found)[:depth]}
    pairs = nb.best_key_pairs(features, members, members, depth).collect()
    assert {(r.key_a, r.key_b, round(r.score, 9)) for r in pairs} == want and len(pairs) == len(want)


@pytest.mark.parametrize("left", [None, [3, 4, 99]])
def test_pairs_are_summed_in_parts_and_never_shuffled(spark, monkeypatch, left):
    monkeypatch.setattr(nb, "CELLS_PER_TASK", 150)
    monkeypatch.setattr(nb, "PAIRS_AT_ONCE", 40)
    draw = random.Random(5)
    cells = {(movie, user): draw.choice([-1.0, 0.5, 2.0]) for user in range(40) for movie in draw.sample(range(30), 9)}
    frame = spark.createDataFrame([(*key, value) for key, value in cells.items()], "movie_id long, user_id long, value double")
    sums = {}
    for (a, user), x in cells.items():
        for b in range(30):
            if b != a and (b, user) in cells and (left is None or a in left):
                sums.setdefault(a, {}).setdefault(b, []).append(x * cells[b, user])
    lists = {a: sorted((-sum(x), b) for b, x in near.items()) for a, near in sums.items()}
    asked = left and spark.createDataFrame([(movie,) for movie in left], "movie_id long")
    pairs = nb.best_shared_sums(frame, 4, asked)
    rows = pairs.collect()
    best = {a: sorted((-r.score, r.b) for r in rows if r.a == a and r.best)[:4] for a in {r.a for r in rows}}
    assert best == {a: near[:4] for a, near in lists.items()}
    assert sorted((r.a, r.b, -r.score) for r in rows if not r.best) == sorted((a, b, s) for a, near in lists.items() for s, b in near if s > 0)
    # Nothing is shuffled after the step that sums pairs.
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString().split("MapInArrow")[0]


def test_stored_pairs_and_cells_are_not_broadcast(spark):
    cells = spark.createDataFrame([(movie, user, 1.0) for user in range(4) for movie in range(9)], "movie_id long, user_id long, value double")
    for found, join in ((nb.unit_vectors(cells), "Inner"), (nb.nearest_items(cells, 3), "LeftAnti")):
        joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and join in line]
        assert joins and all("SortMergeJoin" in line for line in joins)


def test_scores_of_a_user_are_shuffled_once(spark):
    lists = spark.createDataFrame([(1, 1, 2, 0.5), (1, 2, 3, 0.4), (2, 1, 3, 0.3), (2, 2, 9, 0.2), (3, 1, 1, 0.9)],
                                  "movie_id long, rank int, neighbor_id long, score double")
    rated = spark.createDataFrame([(7, 1, 5.0), (7, 2, 4.0), (8, 2, 4.0), (8, 1, 1.0), (9, 3, 4.0)], "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame([(1,), (2,), (3,)], "movie_id long")
    found = sm.item_based_recommend(lists, rated, rated, movies)
    assert sorted((r.user_id, r["rank"], r.movie_id, round(r.score, 9)) for r in found.collect()) == [(7, 1, 3, 0.7), (8, 1, 3, 0.3), (9, 1, 1, 0.9)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("hashpartitioning(user_id") == 1 and "LeftAnti" not in plan
