"""Factorization: seeded model against SQL, the SGD step, training properties."""

from __future__ import annotations

import numpy as np
import pytest
from reelrank.plans import factorization_jobs as jobs


def _sequential_epoch(factors, mu, cells, blocks, lr=0.01, reg=0.01):
    """Plain sequential SGD visiting cells stratum by stratum, block by block."""
    users = {k: [b, list(v)] for (s, k), (b, v) in factors.items() if s == "user"}
    items = {k: [b, list(v)] for (s, k), (b, v) in factors.items() if s == "item"}
    for _, u, i, r in sorted(cells):
        bu, p = users[u]
        bi, q = items[i]
        e = r - (mu + bu + bi + sum(a * b for a, b in zip(p, q)))
        users[u] = [bu + lr * (e - reg * bu), [a + lr * (e * b - reg * a) for a, b in zip(p, q)]]
        items[i] = [bi + lr * (e - reg * bi), [b + lr * (e * a - reg * b) for a, b in zip(p, q)]]
    return users, items


def test_training_beats_the_global_mean(spark, sf_small):
    folder = sf_small.replace("sf0.001", "sf0.01")
    row = jobs.mf_holdout_rmse(spark, folder).first()
    assert row.rmse < 0.95 * row.baseline_rmse


def test_holdout_by_time(spark, sf_small):
    found = {row.part: row for row in jobs.mf_holdout_by_time(spark, sf_small.replace("sf0.001", "sf0.01")).collect()}
    assert set(found) == {"all", "known", "new"} and found["all"].n == found["known"].n + found["new"].n > 0
    assert found["all"].rmse < found["all"].baseline_rmse
    late = {row.part: row for row in jobs.mf_holdout_by_time(spark, sf_small, "2038-01-20 00:00:00").collect()}
    assert [(late[x].n, late[x].rmse) for x in ("all", "known", "new")] == [(0, None)] * 3


def test_written_matrices_hold_the_predictions(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "TRAIN_EPOCHS", 1)
    cells = jobs.mf_train_recommend(spark, sf_small, str(tmp_path)).select("user_id", "movie_id", "prediction", "recommend").toPandas()
    wide = cells.pivot(index="user_id", columns="movie_id")
    for name, column in (("predicted", "prediction"), ("recommend", "recommend")):
        header, *lines = [row.value for row in spark.read.text(str(tmp_path / name)).collect()]
        assert header.split(",")[1:] == [str(x) for x in wide[column].columns]
        found = {int(line.split(",")[0]): [float(x) for x in line.split(",")[1:]] for line in lines}
        assert set(found) == set(wide.index)
        for user in list(found)[::25]:
            assert found[user] == pytest.approx(wide[column].loc[user].tolist())


def test_choose_settings_without_held_out_ratings(spark, tmp_path):
    movies = spark.createDataFrame([(1,)], "movie_id long")
    ratings = spark.sql("select 1L user_id, 1L movie_id, 4D rating, timestamp_ntz'2020-01-01' rated_at")
    rows = jobs.choose_settings(ratings, movies, str(tmp_path), epochs=1).collect()
    assert [(row.n_test, row.rmse) for row in rows] == [(0, None)] * 4
    assert [(row.k, row.reg) for row in rows if row.chosen] == [(3, 0.1)]
