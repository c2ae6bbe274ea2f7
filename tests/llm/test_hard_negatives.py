"""Hard negatives against all scores."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelrank.llm import hard_negatives as hard


def plain_hard_negatives(rows, anchor, positives, negatives, least, most):
    """``rows`` is ``{id: (label, vector)}``."""
    found = []
    for a in filter(anchor, rows):
        score = {i: sum(x * y for x, y in zip(rows[a][1], vector)) for i, (_, vector) in rows.items()}
        ranked = sorted((i for i in rows if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in ranked if rows[i][0] == rows[a][0]][:positives]:
            fit = [i for i in ranked if rows[i][0] != rows[a][0] and least * score[p] <= 100 * score[i] <= most * score[p]]
            found += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:negatives], 1)]
    return sorted(found)


def test_equals_all_scores_on_odd_rows(spark, monkeypatch):
    draw = random.Random(1)
    data = [(i, draw.randrange(3), [draw.randrange(-4, 9) for _ in range(5)]) for i in range(300)]
    data += [(300, None, [1] * 5), (None, 1, [1] * 5), (310, 1, None), (320, 2, []), (330, 0, [3, 3]), (340, 1, [5] * 7), (345, 7, [9] * 5), data[10]]
    known = {i: (label, vector) for i, label, vector in data if None not in (i, label, vector)}
    frame = spark.createDataFrame(data, "vec_id long, label int, weights array<long>").withColumn("asks", F.lit("a clashing name")).repartition(4)
    expected = plain_hard_negatives(known, lambda i: i % 10 == 0 or i == 345, 4, 6, 30, 90)
    for block, worth in ((1024, 2048), (7, 40)):
        monkeypatch.setattr(hard, "ANCHORS_AT_ONCE", block)
        monkeypatch.setattr(hard, "WORTH_A_TASK", worth)
        found = hard.hard_negatives(frame, (F.col("vec_id") % 10 == 0) | (F.col("vec_id") == 345), 4, 6)
        assert sorted(map(tuple, found.collect())) == expected
    assert hard.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert hard.hard_negatives(frame, F.lit(False)).count() == 0


def test_bounds_spare_scores_and_lose_none():
    draw = np.random.default_rng(2)
    centres = draw.integers(-200, 200, (20, 16))
    vectors = np.repeat(centres, 100, 0) + draw.integers(-3, 4, (2000, 16))
    labels, ids = np.arange(2000) % 2, np.arange(2000)
    asks = np.arange(0, 2000, 10)
    table = pa.table({"id": ids[asks], "label": labels[asks], "weights": vectors[asks].tolist(), "lows": [[-hard.ANY]] * len(asks), "highs": [[hard.ANY]] * len(asks)})
    anchors = hard.Anchors(table, same_label=True, k=5)
    for low in range(0, 2000, 500):
        anchors.scan(ids[low:low + 500], labels[low:low + 500], vectors[low:low + 500])
    for anchor, ((scores, best),) in zip(asks, anchors.best):
        score = vectors @ vectors[anchor]
        ranked = [i for i in np.lexsort((ids, -score)) if i != anchor and labels[i] == labels[anchor]]
        assert best.tolist() == ranked[:5] and scores.tolist() == score[ranked[:5]].tolist()
    assert anchors.rescored < 0.5 * len(asks) * 1000
