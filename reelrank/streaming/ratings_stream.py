"""Structured Streaming jobs over the ratings table and rating drop files.

Every job reads its table as a file stream with the declared schema, runs to
the end of the available data (``availableNow``) and can be restarted with
the same work folder: the checkpoint records which files were processed.

Stateful aggregates run in update mode and add each micro-batch's changed keys
to a stored table, in which the newest entry of a key counts. A batch replayed
after a crash adds the same entries again, which changes nothing. Entries of
many batches are put together from time to time, so reading costs what the
table costs, however many batches there were. No watermark is used because
late rows must still count, however late; the state is one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelrank.functions.columns import rating_row_valid, rating_valid
from reelrank.operators import ingest
from reelrank.plans.shape import shape
from reelrank.session import new_work_dir
from reelrank.sources import tables as T
from reelrank.sources.table_store import TableStore, path_exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream with its declared schema.

    A table stored as a folder of files is read as it grows; a single-file
    table is picked out of its folder by name.
    """
    reader = spark.readStream.schema(T.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = T.table_path(folder, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def _run(query_df: DataFrame, mode: str, work: str, name: str, sink) -> None:
    q = (query_df.writeStream.outputMode(mode).queryName(f"{name}_{abs(hash(work)) % 10**8}")
         .option("checkpointLocation", f"{work}/checkpoint")
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


def _newest(entries: DataFrame, keys: list[str]) -> DataFrame:
    """The entry of the latest batch for each key."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return entries.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def _maintained(changes: DataFrame, keys: list[str], work: str, name: str) -> DataFrame:
    """Run a stateful aggregate to the end of its input; return the table that it keeps below ``work``."""
    folder = f"{work}/table"

    def sink(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, folder)
        store.append_folded("entries", batch.withColumn("batch_id", F.lit(batch_id).cast("long")), lambda rows: _newest(rows, keys))
        store.commit()

    _run(changes, "update", work, name, sink)
    columns = StructType([*changes.schema.fields, StructField("batch_id", LongType())])
    return _newest(TableStore(changes.sparkSession, folder).read("entries", columns), keys).drop("batch_id")


# ------------------------------------------------------------ latest rating

def rating_stream_latest(spark: SparkSession, folder: str, work: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's latest valid rating per movie, maintained from the ratings stream.

    The state keeps max(rated_at, rating) per pair, which is independent of
    arrival order: a late row with an older time never replaces a newer one.
    """
    work = work or new_work_dir(spark, "rating-latest")
    stream = stream_table(spark, folder, "ratings", max_files_per_trigger)
    latest = (stream.filter(rating_row_valid()).groupBy("user_id", "movie_id")
              .agg(F.max(F.struct("rated_at", "rating")).alias("latest")))
    table = _maintained(latest, ["user_id", "movie_id"], work, "rating_latest")
    return shape(table.select("user_id", "movie_id", F.col("latest.rating").alias("rating"),
                              F.col("latest.rated_at").alias("rated_at")),
                 "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz")


# -------------------------------------------------------------- running stats

def stream_movie_stats(spark: SparkSession, folder: str, work: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-movie count, sum and mean of valid ratings (time may be null)."""
    work = work or new_work_dir(spark, "movie-stats")
    stream = stream_table(spark, folder, "ratings", max_files_per_trigger)
    stats = (stream.filter(rating_valid()).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    table = _maintained(stats, ["movie_id"], work, "movie_stats")
    return shape(table.select("movie_id", "n", "total", (F.col("total") / F.col("n")).alias("mean")),
                 "movie_id bigint, n bigint, total double, mean double")


def stream_daily_movie_counts(spark: SparkSession, folder: str, work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid ratings per movie per calendar day of rated_at, late rows included."""
    work = work or new_work_dir(spark, "daily-counts")
    stream = stream_table(spark, folder, "ratings", max_files_per_trigger)
    daily = (stream.filter(rating_row_valid())
             .groupBy("movie_id", F.to_date("rated_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    table = _maintained(daily, ["movie_id", "day"], work, "daily_counts")
    return shape(table.select("movie_id", "day", "n", (F.col("total") / F.col("n")).alias("mean")),
                 "movie_id bigint, day date, n bigint, mean double")


def trending_from_daily(daily: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k movies with the most counted ratings (ties: lower movie_id)."""
    w = Window.partitionBy("day").orderBy(F.col("n").desc(), F.col("movie_id").asc())
    top = daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return (top.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("day", F.col("rank").cast("int"), "movie_id", "title", "n"))


def stream_trending_movies(spark: SparkSession, folder: str, work: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per day the ten most-rated movies, from the streamed daily counts."""
    daily = stream_daily_movie_counts(spark, folder, work, max_files_per_trigger)
    return shape(trending_from_daily(daily, T.movies(spark, folder)),
                 "day date, rank int, movie_id bigint, title string, n bigint")


# ------------------------------------------------------------------ sessions

def land_stream(spark: SparkSession, stream: DataFrame, work: str, name: str) -> DataFrame:
    """Append a stream to a Parquet table exactly once (the file sink commits per batch)."""
    q = (stream.writeStream.format("parquet").option("path", f"{work}/table")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
         .queryName(f"{name}_{abs(hash(work)) % 10**8}").start())
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{work}/table")


def sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Group each user's events into sessions split by gaps longer than ``gap``.

    Uses Spark's session windows, which merge sessions partially on the map
    side before shuffling by user; a gap of exactly ``gap`` stays in one
    session.
    """
    grouped = events.groupBy("user_id", F.session_window("rated_at", gap).alias("w")).agg(
        F.min("rated_at").alias("session_start"), F.max("rated_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_rows"), F.collect_set("movie_id").alias("movies"))
    return grouped.select("user_id", "session_start", "session_end", "n_rows",
                          F.size("movies").cast("long").alias("n_movies"))


def stream_user_sessions(spark: SparkSession, folder: str, work: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions of rating activity per user, from the ratings stream.

    The stream lands rows with a known time exactly once; late rows are
    placed by rated_at when sessions are formed over the landed table.
    """
    work = work or new_work_dir(spark, "user-sessions")
    stream = stream_table(spark, folder, "ratings", max_files_per_trigger)
    landed = land_stream(spark, stream.filter(F.col("rated_at").isNotNull())
                         .select("user_id", "movie_id", "rated_at"), work, "user_sessions")
    return shape(sessions(landed), "user_id bigint, session_start timestamp_ntz, "
                 "session_end timestamp_ntz, n_rows bigint, n_movies bigint")


# --------------------------------------------------------------- drop files

DROP_RATINGS = "line_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, batch_id bigint, month int"


def rating_drop_stream_ingest(spark: SparkSession, folder: str, work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest rating drop lines as they arrive: quarantine bad lines, append each valid rating once.

    Per micro-batch the lines are parsed; rejected ones go to
    ``work/quarantine``; distinct valid ratings not already in
    ``work/ratings`` are appended with their lowest line_id. Each batch
    writes its own folder (overwritten on replay), so a restart after a stop
    neither skips nor repeats a file. Ratings are kept by month: equal ones have
    the same time, so a batch reads only the months that it brings ratings for.
    """
    work = work or new_work_dir(spark, "drop-ingest")
    stream = stream_table(spark, folder, "rating_lines", max_files_per_trigger)
    target = f"{work}/ratings"

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_rating_lines(batch).cache()
        (parsed.filter(F.col("error").isNotNull())
         .write.mode("overwrite").parquet(f"{work}/quarantine/batch_id={batch_id}"))
        new = ingest.distinct_drop_ratings(parsed).withColumn("month", F.date_format("rated_at", "yyyyMM").cast("int"))
        if path_exists(spark, target):
            months = [row.month for row in new.select("month").distinct().collect()]
            earlier = spark.read.schema(DROP_RATINGS).parquet(target).where(F.col("month").isin(months) & (F.col("batch_id") < batch_id))
            new = new.join(earlier, ["user_id", "movie_id", "rating", "rated_at"], "left_anti")
        new.write.mode("overwrite").partitionBy("month").parquet(f"{target}/batch_id={batch_id}")
        parsed.unpersist()

    _run(stream, "append", work, "drop_ingest", sink)
    return shape(spark.read.schema(DROP_RATINGS).parquet(target), "line_id bigint, user_id bigint, movie_id bigint, "
                 "rating double, rated_at timestamp_ntz")
