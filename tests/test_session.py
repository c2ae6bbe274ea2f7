"""Written intermediate tables: what they leave on disk."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from reelrank.llm.suffix_dedup import remove_repeated_passages
from reelrank.operators.similar_movies import rating_neighbors_all
from reelrank.session import StepTable, checkpoint_root, written


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


def left_over(spark, before: set[str]) -> set[str]:
    """Shuffle files that are new and still there; Spark removes them in the background."""
    for _ in range(50):
        if not (new := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    return new


def test_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test-counts")
    assert not left_over(spark, before)
    assert counts.agg(F.sum("count")).first()[0] == 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_repeated_passages_leave_no_shuffle_files_until_read(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"{i} start {passage} end {i}") for i in range(4)], "doc_id long, text string")
    before = shuffle_files(spark)
    kept = remove_repeated_passages(docs)
    assert not left_over(spark, before)
    assert [row.n_removed > 100 for row in kept.orderBy("doc_id").collect()] == [False, True, True, True]


def test_step_table_keeps_only_its_newest_state(spark):
    steps = StepTable(spark, "test-steps")
    state = steps.replace(spark.range(5))
    for _ in range(3):
        state = steps.replace(state.select((F.col("id") + 1).alias("id")))
    assert sorted(row.id for row in state.collect()) == [3, 4, 5, 6, 7]
    folder = os.path.dirname(os.path.dirname(state.inputFiles()[0].removeprefix("file://")))
    assert len(os.listdir(folder)) <= 2 and "4" in os.listdir(folder)


def work_files(spark) -> set[str]:
    root = checkpoint_root(spark).removeprefix("file:")
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.startswith("part-")}


def test_neighbour_lists_do_not_store_all_pairs(spark):
    ratings = spark.createDataFrame([(u, i, float((u * i) % 5 + 1)) for u in range(3) for i in range(1, 61)], "user_id long, movie_id long, rating double")
    before = work_files(spark)
    assert rating_neighbors_all(ratings, k=2, more_than=10).count() == 120
    new = [path for path in work_files(spark) - before]
    assert new and all(spark.read.parquet(path).count() <= 180 for path in new if path.endswith(".parquet"))
    assert all(path.endswith(".parquet") for path in new)
