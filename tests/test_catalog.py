"""Catalog cleaning, genre vocabulary and genre terms agree with plain-Python readings."""

from __future__ import annotations

import re

import pytest

import brute
from compare import assert_same_rows, spark_rows
from reelrank.plans import recommenders, reports


@pytest.fixture(params=["small", "odd"])
def folder(request, sf_small, sf_odd):
    return sf_small if request.param == "small" else sf_odd


def _clean(t):
    if t is None:
        return None
    return re.sub(" {2,}", " ", t).strip(" ")


def test_movies_clean(spark, folder):
    movies = brute.load(folder, "movies")
    want = []
    for m, t, g in zip(movies.movie_id, movies.title, movies.genres):
        t = None if not isinstance(t, str) else t
        g = None if not isinstance(g, str) else g
        ct = _clean(t)
        base = None if ct is None else brute.base_title(ct)
        year = None
        if ct is not None:
            hit = re.search(r"\((\d{4})(?:-\d{4})?\)$", ct.strip())
            year = int(hit.group(1)) if hit else None
        genres = [x for x in brute.genre_set(g) if x != "(unlisted)"]
        want.append((int(m), ct, base, year, tuple(genres)))
    assert_same_rows(spark_rows(reports.movies_clean(spark, folder)), want)


def test_genre_vocabulary(spark, folder):
    movies = brute.load(folder, "movies").sort_values("movie_id")
    order = []
    for g in movies.genres:
        if not isinstance(g, str):
            continue
        for x in g.split("|"):
            x = x.strip().lower()
            if x and x not in order:
                order.append(x)
    want = [(g, i) for i, g in enumerate(order)]
    assert_same_rows(spark_rows(reports.genre_vocabulary(spark, folder)), want)


def test_genre_term_counts(spark, folder):
    corpus = brute.tfidf_corpus(brute.load(folder, "movies"), brute.load(folder, "ratings"))
    want = []
    for m, g in zip(corpus.movie_id, corpus.genres):
        counts = {}
        for t in brute.terms(g):
            counts[t] = counts.get(t, 0) + 1
        want.extend((int(m), t, c) for t, c in counts.items())
    assert_same_rows(spark_rows(recommenders.genre_term_counts(spark, folder)), want)
