"""The manifest against plain hash trees."""

import hashlib
import random

from pyspark.sql import functions as F

from llm.odd_rows import frame, rows
from reelrank.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def plain_tree(nodes, fan):
    """The last node, and each leaf's siblings to the left and right on every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fan, len(nodes))) for i in range(0, len(nodes), fan)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append("".join(nodes[run.start:i]) + "|" + "".join(nodes[i + 1:run.stop]))
        nodes, below = [digest(*(nodes[i] for i in run)) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], paths


def plain_manifest(leaves, fan=3):
    """``{(source, id): (subroot, root, proof)}`` of ``{(source, id): leaf}``."""
    names = sorted({name for name, _ in leaves}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: sorted(i for other, i in leaves if other == name) for name in names}
    done = {name: plain_tree([leaves[name, i] for i in ids], fan) for name, ids in trees.items()}
    root, upper = plain_tree([done[name][0] for name in names], fan)
    return {(name, i): (done[name][0], root, ",".join(path + above))
            for name, above in zip(names, upper) for i, path in zip(trees[name], done[name][1])}


def test_trees_of_any_size_equal_plain_ones(spark):
    draw = random.Random(6)
    sizes = {None: 5, "a": 1, "b": 2200, "é": 28, "z": 729, "": 730}
    ids = draw.sample(range(-20_000, 40_000), sum(sizes.values()) - 1) + [2**40]
    data = [(i, name, plain_leaf(i, name)) for i, name in zip(ids, (x for x, n in sizes.items() for _ in range(n)))]
    leaves = spark.createDataFrame(data, "doc_id long, source string, leaf string").withColumn("proof", F.lit("a clashing name")).repartition(5)
    expected = plain_manifest({(name, i): leaf for i, name, leaf in data})
    found = merkle.manifest(leaves).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(data)
    for row in found:
        assert (row.subroot, row.root, row.proof) == expected[row.source, row.doc_id]
        assert row.folded == row.root


def test_a_changed_row_does_not_lead_to_the_root(spark):
    leaves = spark.range(50).select(F.col("id").alias("doc_id"), (F.col("id") % 4).cast("string").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = merkle.manifest(leaves, fan=2)
    fits = merkle.fold(F.when(F.col("doc_id") == 7, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf")), F.col("proof")) == F.col("root")
    assert [row.doc_id for row in found.where(~fits).collect()] == [7]


def test_odd_rows(spark):
    fields = ("doc_id", "source", "lang", "text")
    docs = frame(spark, [*rows(), (None, "no id", "en", None, None, None), (4, "another text", "en", None, None, None)])
    leaves = docs.select("*", merkle.leaf(*fields).alias("leaf"))
    best = {}
    for i, text, lang, source, *_ in [*rows(), (4, "another text", "en", None)]:
        leaf = plain_leaf(i, source, lang, text)
        best[source, i] = min(leaf, best.get((source, i), leaf))
    expected = plain_manifest(best)
    found = merkle.manifest(leaves).collect()
    assert len(found) == len(rows()) + 2
    for row in found:
        assert (row.subroot, row.root, row.proof) == (expected[row.source, row.doc_id] if row.doc_id is not None else (None, expected[None, 4][1], None))
    assert merkle.manifest(leaves.limit(0)).count() == 0
    assert {row.root for row in merkle.manifest(leaves.where("doc_id is null")).collect()} == {None}
    assert merkle.manifest(leaves.where("doc_id = 5")).first()[-3:] == (best["s5", 5] if ("s5", 5) in best else best[None, 5],) * 2 + ("",)
