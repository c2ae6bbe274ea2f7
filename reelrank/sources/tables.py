"""Explicit schemas of the tables the jobs read, and a reader for them.

Every table is one Parquet file (or folder) named ``<name>.parquet`` inside a
data folder. Reading with a declared schema avoids schema inference and keeps
column pruning and filter pushdown working at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampNTZType()),
])

RAW_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TITLE_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query", T.StringType()),
])

ID_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("movie_ref", T.LongType()),
])

SCHEMAS = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "rating_lines": RAW_LINES,
    "catalog_lines": RAW_LINES,
    "title_queries": TITLE_QUERIES,
    "id_queries": ID_QUERIES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_lines")


def catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_lines")


def title_queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_queries")


def id_queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "id_queries")
