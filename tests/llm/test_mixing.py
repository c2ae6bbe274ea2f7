"""Mixing sources: targets, whole copies and closeness of what is taken."""

import random
import re

import pytest
from pyspark.sql import functions as F

from llm.odd_rows import frame, rows
from reelrank.llm import mixing


def plain_targets(sizes, weights, most):
    """Share all words by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda x: (x is None, (x or "").encode()))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full, target = {name for name in names if not sizes[name]}, dict.fromkeys(names, 0.0)
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[name] for name in full)
        free = [name for name in names if name not in full]
        for name in names:
            target[name] = most * sizes[name] if name in full else rest * weight[name] / sum(weight[x] for x in free)
        above = {name for name in free if target[name] > most * sizes[name]}
        if not above:
            return target
        full |= above


def made_up(spark, seed=4):
    draw = random.Random(seed)
    sizes = {"a": 400, "b": 300, "é": 120, "Z": 3, None: 80, "none": 2}
    data = [(i, " ".join(["word"] * (0 if source == "none" else draw.choice([0, 1, 5, 40, 300]))), source)
            for i, source in enumerate(x for x, n in sizes.items() for _ in range(n))]
    return data, spark.createDataFrame(data, "doc_id long, text string, source string").withColumn("size", F.lit("a clashing name")).repartition(5)


def test_sources_reach_their_targets_in_whole_copies(spark):
    data, docs = made_up(spark)
    found = mixing.mix(docs, [5, 2, 1], 3).collect()
    sizes, source = {}, {i: name for i, _, name in data}
    for _, text, name in data:
        sizes[name] = sizes.get(name, 0) + len(text.split())
    target = plain_targets(sizes, [5, 2, 1], 3)
    assert sorted(row.doc_id for row in found) == sorted(source)
    taken = dict.fromkeys(sizes, 0)
    for row in found:
        name = source[row.doc_id]
        assert row.source_size == sizes[name] and row.target == pytest.approx(target[name])
        assert row.taken == row.copies * row["size"] <= 3 * row["size"]
        taken[name] += row.taken
    for name in sizes:
        longest = max(len(text.split()) for _, text, other in data if other == name)
        assert abs(taken[name] - target[name]) <= longest / 2 + 1e-6
    assert sorted(found) == sorted(mixing.mix(docs.repartition(2), [5, 2, 1], 3).collect())


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("ten words " * 5).alias("text"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"))
    liked = F.when(F.col("id") % 2 == 0, 9.0)
    found = mixing.mix(docs, [1, 3], 3, preference=liked).where("doc_id < 2000")
    even, odd = (found.where(F.col("doc_id") % 2 == i).agg(F.sum("copies")).first()[0] for i in (0, 1))
    assert even + odd == 1000 and even > 2.5 * odd


def test_odd_rows(spark):
    found = mixing.mix(frame(spark), [5, 2, 1]).collect()
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows()}
    assert sorted((row.doc_id, row["size"]) for row in found) == sorted((row[0], words[row[0]]) for row in rows())
    assert mixing.mix(frame(spark, []), [5, 2, 1]).count() == 0
    assert {row.taken for row in mixing.mix(frame(spark).where("doc_id < 3"), [1]).collect()} == {0}
