"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from reelrank.operators import approx
from reelrank.plans import approx_jobs


@pytest.fixture(params=["small", "odd"])
def folder(request, sf_small, sf_odd):
    return sf_small if request.param == "small" else sf_odd


def test_distinct_raters_within_5_percent(spark, folder):
    r = brute.load(folder, "ratings")
    exact = r.groupby("movie_id")["user_id"].nunique().to_dict()
    got = {row.movie_id: row.estimate for row in approx_jobs.approx_distinct_raters(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, folder):
    r = brute.load(folder, "ratings")
    v = r[r.rating.notna() & (r.rating >= 0.5) & (r.rating <= 5.0)]
    groups = {m: np.sort(g.rating.to_numpy()) for m, g in v.groupby("movie_id")}
    rows = approx_jobs.approx_rating_quantiles(spark, folder).collect()
    assert {row.movie_id for row in rows} == set(groups)
    for row in rows:
        vals = groups[row.movie_id]
        n = len(vals)
        assert row.n == n
        for f, q in ((0.5, row.p50), (0.9, row.p90)):
            assert q in set(vals)
            assert (vals < q).sum() <= f * n + 0.01 * n
            assert (vals <= q).sum() >= f * n - 0.01 * n


def test_heavy_movies(spark, folder):
    r = brute.load(folder, "ratings")
    share = (r.groupby("movie_id").size() / len(r)).to_dict()
    got = {row.movie_id: row.share for row in approx_jobs.approx_heavy_movies(spark, folder).collect()}
    for m, s in share.items():
        if s >= 0.01:
            assert m in got
    for m, s in got.items():
        assert share[m] >= 0.005
        assert abs(s - share[m]) <= 0.001


def _recall(got_rows, exact_rows, tol):
    got = {}
    for m, rank, n, s in got_rows:
        got.setdefault(m, {})[rank] = s
    ok = total = 0
    for m, rank, n, s in exact_rows:
        total += 1
        if got.get(m, {}).get(rank, -1e9) >= s - tol:
            ok += 1
    return ok / max(total, 1)


def test_genre_neighbors_near_best(spark, folder):
    movies = brute.load(folder, "movies")
    exact = brute.genre_neighbors(movies)
    got = [tuple(r) for r in approx_jobs.approx_genre_neighbors(spark, folder).collect()]
    assert _recall(got, exact, 0.05) >= 0.95
    ids, sim = brute.genre_matrix(movies)
    row = {int(i): k for k, i in enumerate(ids)}
    for m, _, n, s in got:
        assert s == pytest.approx(sim[row[m], row[n]], abs=1e-9)


def test_rating_neighbors_near_best(spark, folder):
    ids, sim = brute.rating_sim(brute.load(folder, "ratings"))
    exact = []
    for r, mid in enumerate(ids):
        for rank, (nid, s) in enumerate(brute.rank_lists(ids, sim[r], mid, 10), 1):
            exact.append((int(mid), rank, nid, s))
    got = [tuple(r) for r in approx_jobs.approx_rating_neighbors(spark, folder).collect()]
    assert _recall(got, exact, 0.05) >= 0.90
    row = {int(i): k for k, i in enumerate(ids)}
    for m, _, n, s in got:
        assert s == pytest.approx(sim[row[m], row[n]], abs=1e-9)


def test_distinct_raters_do_not_depend_on_order(spark):
    rows = spark.range(60_000).selectExpr("1L AS movie_id", "id % 30000 AS user_id")
    found = {approx.approx_distinct_raters(rows.orderBy(order)).first().estimate for order in ("user_id", F.desc("user_id"), F.hash("user_id"))}
    assert len(found) == 1 and abs(found.pop() - 30_000) < 1500


def test_sampled_raters_still_give_exact_scores(spark):
    """Two movies for each third of the users, and movie 9 for all of them; every movie exceeds the sample."""
    cells = spark.range(4000).selectExpr(
        "id AS user_id", "explode(array(2 * (id % 3), 2 * (id % 3) + 1, 9L)) AS movie_id", "1.0D AS value")
    found = {(r.movie_id, r.rank): r for r in approx.approx_rating_neighbors(cells, k=2, sample=64).collect()}
    assert len(found) == 7 * 2
    for movie in range(6):
        users = len(range(movie // 2, 4000, 3))
        twin, popular = found[movie, 1], found[movie, 2]
        assert (twin.neighbor_id, popular.neighbor_id) == (movie ^ 1, 9)
        assert twin.score == pytest.approx(1.0) and popular.score == pytest.approx((users / 4000) ** 0.5)
