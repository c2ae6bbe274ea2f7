"""Streaming jobs reach the same final tables as batch definitions, in any batching."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import brute
import ingest_reference as ref
from compare import assert_same_rows, spark_rows
from reelrank.operators import ratings as R
from reelrank.streaming import ratings_stream as rs


@pytest.fixture(scope="module")
def split_folder(spark, sf_small):
    """The small tables with ratings and drop lines split into several files."""
    out = tempfile.mkdtemp(prefix="reelrank-stream-test-")
    for name, parts in (("ratings", 4), ("rating_lines", 3)):
        df = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        order = "line_id" if name == "rating_lines" else "rated_at"
        df.repartitionByRange(parts, order).write.parquet(os.path.join(out, f"{name}.parquet"))
    spark.read.parquet(os.path.join(sf_small, "movies.parquet")).write.parquet(
        os.path.join(out, "movies.parquet"))
    return out


@pytest.fixture(params=["one_batch", "many_batches"])
def source(request, sf_small, split_folder):
    if request.param == "one_batch":
        return sf_small, None
    return split_folder, 1


def test_rating_stream_latest(spark, sf_small, source):
    folder, per_trigger = source
    got = rs.rating_stream_latest(spark, folder, max_files_per_trigger=per_trigger)
    want = R.current_ratings(spark.read.parquet(f"{sf_small}/ratings.parquet"))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_restart_continues_without_repeats(spark, sf_small, split_folder, tmp_path):
    work = str(tmp_path / "work")
    first = rs.stream_movie_stats(spark, split_folder, work=work, max_files_per_trigger=1)
    again = rs.stream_movie_stats(spark, split_folder, work=work, max_files_per_trigger=1)
    assert_same_rows(spark_rows(again), spark_rows(first))


def test_stream_movie_stats(spark, sf_small, source):
    folder, per_trigger = source
    r = spark.read.parquet(f"{sf_small}/ratings.parquet").filter(
        F.col("rating").between(0.5, 5.0) & ~F.isnan("rating"))
    want = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("t"),
                                     F.avg("rating").alias("m"))
    assert_same_rows(spark_rows(rs.stream_movie_stats(spark, folder, max_files_per_trigger=per_trigger)),
                     spark_rows(want))


def test_daily_counts_and_trending(spark, sf_small, source):
    folder, per_trigger = source
    r = spark.read.parquet(f"{sf_small}/ratings.parquet").filter(
        F.col("rating").between(0.5, 5.0) & ~F.isnan("rating") & F.col("rated_at").isNotNull())
    want = r.groupBy("movie_id", F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
    work = tempfile.mkdtemp(prefix="reelrank-daily-")
    got = rs.stream_daily_movie_counts(spark, folder, work=os.path.join(work, "w"),
                                       max_files_per_trigger=per_trigger)
    assert_same_rows(spark_rows(got), spark_rows(want))
    movies = brute.load(sf_small, "movies")
    titles = dict(zip(movies.movie_id, movies.title))
    pdf = want.toPandas().sort_values(["day", "n", "movie_id"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("day").cumcount() + 1
    pdf = pdf[pdf["rank"] <= 10]
    expect = [(d, int(k), int(m), titles.get(m), int(n)) for m, d, n, _, k in pdf.itertuples(index=False)]
    trending = rs.trending_from_daily(got, spark.read.parquet(f"{sf_small}/movies.parquet"))
    assert_same_rows(spark_rows(trending), expect)


def test_user_sessions(spark, sf_small, source):
    folder, per_trigger = source
    r = brute.load(sf_small, "ratings")
    r = r[r["rated_at"].notna()].sort_values(["user_id", "rated_at"])
    want = []
    for u, g in r.groupby("user_id"):
        cur = None
        for t, m in zip(g.rated_at, g.movie_id):
            t = t.to_pydatetime()
            if cur is None or t - cur["end"] > dt.timedelta(minutes=30):
                if cur:
                    want.append((int(u), cur["start"], cur["end"], cur["n"], len(cur["m"])))
                cur = {"start": t, "end": t, "n": 0, "m": set()}
            cur["end"], cur["n"] = t, cur["n"] + 1
            cur["m"].add(m)
        want.append((int(u), cur["start"], cur["end"], cur["n"], len(cur["m"])))
    got = rs.stream_user_sessions(spark, folder, max_files_per_trigger=per_trigger)
    assert_same_rows(spark_rows(got), want)


def test_drop_stream_ingest(spark, sf_small, source):
    folder, per_trigger = source
    df = brute.load(sf_small, "rating_lines").sort_values("line_id")
    lines = list(zip(df.line_id.astype(int), df.batch, df.line_no.astype(int), df.line))
    best = {}
    for row in ref.parse_ratings(lines):
        if row[-1] is None:
            key = row[3:7]
            best[key] = min(best.get(key, row[0]), row[0])
    want = [(lid,) + key for key, lid in best.items()]
    got = rs.rating_drop_stream_ingest(spark, folder, max_files_per_trigger=per_trigger)
    assert_same_rows(spark_rows(got), want)
