"""Incremental refresh equals a full recompute; the all-methods table unions the four."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from reelrank.plans import recommenders as rc
from reelrank.sources import tables as T


def test_recommend_all_queries(spark, sf_small, tmp_path):
    first = rc.recommend_all_queries(spark, sf_small, str(tmp_path / "out")).count()
    out = rc.recommend_all_queries(spark, sf_small, str(tmp_path / "out"))
    assert out.count() == first
    parts = {
        "tfidf_cosine": rc.tfidf_cosine_recommend(spark, sf_small),
        "tfidf_sigmoid": rc.tfidf_sigmoid_recommend(spark, sf_small),
        "genre_knn": rc.genre_knn_recommend(spark, sf_small).drop("genres"),
        "rating_knn": rc.rating_knn_recommend(spark, sf_small).drop("matched_movie_id"),
    }
    for method, df in parts.items():
        got = out.filter(F.col("method") == method).drop("method")
        assert_same_rows(spark_rows(got.select(*df.columns)), spark_rows(df))
