"""Text quality by a sparse rule ensemble over text statistics.

A small forest of shallow trees proposes rules: every path from a root is a
conjunction of bounds on statistics. A logistic regression with a lasso
penalty weighs the rules and drops most of them. What stays is compiled into
one Spark column, so scoring runs no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from reelrank.session import written

# A rule: (statistic, whether the value lies above the bound, bound), all of which must hold.
Rule = tuple[tuple[str, bool, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; a null text counts as empty, and shares of nothing are 0."""
    text = F.coalesce(text, F.lit(""))
    length, words, lines = F.length(text), F.split(F.trim(text), r"\s+"), F.split(text, "\n")
    share = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0)).cast("double")
    letters = F.regexp_count(text, F.lit(r"\p{L}"))
    return {
        "characters": length.cast("double"),
        "letters": share(letters, length),
        "capitals": share(F.regexp_count(text, F.lit(r"\p{Lu}")), letters),
        "digits": share(F.regexp_count(text, F.lit(r"\p{N}")), length),
        "signs": share(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"()-]")), length),
        "word_length": share(length, F.size(words)),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "distinct_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
    }


def with_statistics(docs: DataFrame, text_col: str, *keep: str) -> DataFrame:
    return docs.select(*keep, *(column.alias(f"stat_{name}") for name, column in statistics(F.col(text_col)).items()))


def tree_paths(tree: str, names: list[str]) -> set[Rule]:
    """The rules of all nodes but the root, read from a printed decision tree."""
    paths, path = set(), []
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (.+)\)$", line):
            depth = len(found[1])
            path = [x for x in path if x[0] < depth] + [(depth, (names[int(found[2])], found[3] == ">", float(found[4])))]
            tightest: dict[tuple[str, bool], float] = {}
            for _, (name, above, bound) in path:
                tighter = max if above else min
                tightest[name, above] = tighter(bound, tightest.get((name, above), bound))
            paths.add(tuple(sorted((*key, bound) for key, bound in tightest.items())))
    return paths


def holds(rule: Rule) -> Column:
    tests = [F.col(f"stat_{name}") > bound if above else F.col(f"stat_{name}") <= bound for name, above, bound in rule]
    return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a score is the logistic function of the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Score from 0 to 1 over the columns of :func:`with_statistics`."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          max_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.0005) -> RuleEnsemble:
    """Fit an ensemble on labelled documents: label 1 is good, 0 is bad, others and nulls are ignored.

    About ``max_rows`` labels are used, chosen by a hash of the id. If all of
    them agree, or there are none, there are no rules and every text scores alike.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label in (0, 1) and id is not null").distinct()
    share = int((1 << 20) * max_rows / max(1, labels.count())) + 1
    # Bounded by max_rows, so every task can hold it.
    chosen = F.broadcast(labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share))
    rows = written(with_statistics(docs.select(F.col(id_col).alias("id"), text_col).join(chosen, "id"), text_col, "label"), "quality-sample")
    count, mean = rows.agg(F.count("*"), F.avg("label")).first()
    if not count or mean in (0.0, 1.0):
        return RuleEnsemble(0.0 if not count else (mean - 0.5) * 10, {})
    names = [name.removeprefix("stat_") for name in rows.columns if name != "label"]
    vectors = rows.select("label", array_to_vector(F.array(*[f"stat_{name}" for name in names])).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(vectors)
    rules = sorted(set().union(*(tree_paths(tree.toDebugString, names) for tree in forest.trees)))
    if not rules:
        return RuleEnsemble(0.0, {})
    held = rows.select("label", array_to_vector(F.array(*[holds(rule).cast("double") for rule in rules])).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held)
    return RuleEnsemble(fitted.intercept, {rule: float(weight) for rule, weight in zip(rules, fitted.coefficients.toArray()) if weight})


def score_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text", *keep: str) -> DataFrame:
    """The ``keep`` columns and ``score`` of every document; null and empty texts are scored by their statistics too."""
    rows = with_statistics(docs, text_col, *keep)
    found = [name for name in rows.columns if name not in keep]
    # A filter on the score would otherwise be moved below the statistics and compute them anew for every rule.
    return rows.select(*keep, F.inline(F.array(F.struct(*found)))).select(*keep, model.score().alias("score"))
