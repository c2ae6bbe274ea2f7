"""Comparison of recommenders against brute-force lists, and genre suggestions."""

from __future__ import annotations

import numpy as np

import brute
from compare import assert_same_rows, spark_rows
from reelrank.plans import recommenders as rc


def near_lists(ids, cosine):
    return {int(i): [(b, cosine[row, at]) for b, at in ((b, int(np.flatnonzero(ids == b)[0]))
                     for b, _ in brute.rank_lists(ids, cosine[row], i, 10))] for row, i in enumerate(ids)}


def test_suggest_missing_genres(spark, sf_odd):
    movies = brute.load(sf_odd, "movies")
    ids, cosine = brute.rating_sim(brute.load(sf_odd, "ratings"))
    names = {int(i): [x for x in brute.genre_set(g) if x != "(unlisted)"] for i, g in zip(movies.movie_id, movies.genres)}
    titles, want = dict(zip(movies.movie_id, movies.title)), []
    for row, movie in enumerate(ids):
        if movie in names and not names[movie]:
            near = sorted((-round(s, 9), int(b), s) for b, s in zip(ids, cosine[row]) if names.get(b) and round(s, 9) > 0)[:10]
            total = sum(s for *_, s in near)
            want += [(int(movie), genre, titles[movie], sum(s for _, b, s in near if genre in names[b]) / total)
                     for genre in {genre for _, b, _ in near for genre in names[b]}]
    assert want
    assert_same_rows(spark_rows(rc.suggest_missing_genres(spark, sf_odd)), want)
