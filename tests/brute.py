"""Brute-force reference implementations used only by the tests.

They follow the documented definitions directly (all pairs, plain Python and
NumPy) and are only practical on the small test tables.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd

TOKEN = re.compile(r"(?u)\b\w\w+\b")


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def genre_set(g):
    if g is None:
        return []
    out = []
    for x in g.split("|"):
        x = x.strip().lower()
        if x and x not in out:
            out.append(x)
    return out


def rank_lists(ids, scores, query_idx, k, exclude=True):
    """Rank all candidates for one query: score rounded to 9 decimals desc, then id."""
    order = sorted(((-round(float(s), 9), int(i)) for i, s in zip(ids, scores)))
    out = []
    for neg, i in order:
        if exclude and i == query_idx:
            continue
        out.append((i, -neg))
        if len(out) == k:
            break
    return out


def genre_matrix(movies: pd.DataFrame):
    ids = movies["movie_id"].to_numpy()
    sets = [set(genre_set(g)) for g in movies["genres"]]
    vocab = sorted(set().union(*sets)) if sets else []
    pos = {g: i for i, g in enumerate(vocab)}
    m = np.zeros((len(ids), len(vocab)))
    for r, s in enumerate(sets):
        for g in s:
            m[r, pos[g]] = 1.0
    norms = np.sqrt(m.sum(axis=1))
    safe = np.where(norms > 0, norms, 1.0)
    unit = m / safe[:, None]
    return ids, unit @ unit.T


def genre_neighbors(movies: pd.DataFrame, k=10):
    ids, sim = genre_matrix(movies)
    rows = []
    for r, mid in enumerate(ids):
        for rank, (nid, s) in enumerate(rank_lists(ids, sim[r], mid, k), 1):
            rows.append((int(mid), rank, nid, s))
    return rows


def tfidf_corpus(movies, ratings):
    rated = set(ratings["movie_id"].tolist())
    m = movies[movies["genres"].notna() & movies["movie_id"].isin(rated)].copy()
    m["title_key"] = m["title"].fillna("\x00null")
    keep = m.groupby(["title_key", "genres"], dropna=False)["movie_id"].min()
    return m[m["movie_id"].isin(set(keep.tolist()))].sort_values("movie_id")


def terms(g):
    toks = TOKEN.findall(g.lower())
    return toks + [a + " " + b for a, b in zip(toks, toks[1:])]


def tfidf_matrix(corpus):
    docs = [terms(g) for g in corpus["genres"]]
    vocab = sorted(set(t for d in docs for t in d))
    pos = {t: i for i, t in enumerate(vocab)}
    n = len(docs)
    tf = np.zeros((n, len(vocab)))
    for r, d in enumerate(docs):
        for t in d:
            tf[r, pos[t]] += 1
    df = (tf > 0).sum(axis=0)
    w = tf * (np.log((1 + n) / (1 + df)) + 1)
    norms = np.sqrt((w * w).sum(axis=1))
    w = w / np.where(norms > 0, norms, 1.0)[:, None]
    return corpus["movie_id"].to_numpy(), w, len(vocab), vocab


def base_title(t):
    if t is None:
        return None
    i = t.find(" (")
    return t if i < 0 else t[:i]


def match_queries(corpus, queries):
    bases = {}
    for mid, t in zip(corpus["movie_id"], corpus["title"]):
        b = base_title(t)
        if b is not None:
            bases[b] = min(bases.get(b, mid), mid)
    out = []
    for qid, q in zip(queries["query_id"], queries["query"]):
        if q is None or q == "" or q not in bases:
            continue
        out.append((int(qid), int(bases[q])))
    return out


def tfidf_recommend(movies, ratings, queries, kernel="cosine", k=7):
    corpus = tfidf_corpus(movies, ratings)
    ids, w, v, _ = tfidf_matrix(corpus)
    sim = w @ w.T
    if kernel == "sigmoid":
        sim = np.tanh(sim / v + 1.0)
    row = {int(i): r for r, i in enumerate(ids)}
    titles = dict(zip(corpus["movie_id"], corpus["title"]))
    rows = []
    for qid, mid in match_queries(corpus, queries):
        for rank, (nid, s) in enumerate(rank_lists(ids, sim[row[mid]], mid, k), 1):
            rows.append((qid, rank, nid, titles[nid], round(s, 6)))
    return rows


def rating_cells(ratings, more_than=80):
    r = ratings[ratings["rating"].notna() & ~np.isnan(ratings["rating"].astype(float))]
    counts = r.groupby("user_id").size()
    active = set(counts[counts > more_than].index)
    r = r[r["user_id"].isin(active)]
    return r.groupby(["movie_id", "user_id"])["rating"].mean().reset_index()


def rating_sim(ratings, more_than=80):
    cells = rating_cells(ratings, more_than)
    piv = cells.pivot(index="movie_id", columns="user_id", values="rating").fillna(0.0)
    ids = piv.index.to_numpy()
    m = piv.to_numpy()
    norms = np.sqrt((m * m).sum(axis=1))
    unit = m / np.where(norms > 0, norms, 1.0)[:, None]
    return ids, unit @ unit.T


def levenshtein(a: str, b: str) -> int:
    if len(a) < len(b):
        a, b = b, a
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def normal(s: str) -> str:
    out = "".join(c if c.isalnum() else " " for c in s.lower())
    return " ".join(out.split())


def sim(a: str, b: str) -> float:
    longest = max(len(a), len(b))
    return 1.0 if longest == 0 else 1.0 - levenshtein(a, b) / longest


def match_score(q: str, t: str) -> float:
    qs, ts = " ".join(sorted(q.split(" "))) if q else "", " ".join(sorted(t.split(" "))) if t else ""
    return max(100 * sim(q, t), 95 * sim(qs, ts))

