"""Reports, cleaning and catalog jobs agree with their DuckDB reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.operators import  ratings as R


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_ratings_of_a_popular_movie_meet_the_catalog_in_several_tasks(spark, monkeypatch, how):
    monkeypatch.setattr(R, "RATINGS_PER_TASK", 20)
    rows = [(user, 1 if user < 200 else user % 9, 3.0) for user in range(260)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    catalog = spark.createDataFrame([(movie,) for movie in range(6)], "movie_id long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = R.join_catalog(ratings, catalog, ratings, how).select("user_id", "movie_id", "rating", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(row[:3] for row in found) == [row for row in rows if row[1] < 6]
    assert len({row.task for row in found if row.movie_id == 1}) > 3
