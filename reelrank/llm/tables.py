"""Reading the text tables and writing intermediate tables that outlive lost executors."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from reelrank.session import written
from reelrank.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``; the path may be in any store that Spark reads."""
    return spark.read.parquet(table_path(folder, name))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_blocks(texts: DataFrame, text: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` the texts fill; 1 at least."""
    total = texts.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    return max(1, math.ceil(total / block_bytes))


def running_total(rows: DataFrame, value: Column, order: list[Column], groups: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value``, a whole number, over the rows of their group that come earlier.

    Rows are dealt to tasks by ranges of ``groups`` and ``order``, and tasks
    exchange one total a group, so a group may have any size. ``groups`` name
    columns without nulls. Rows that tie in ``order`` come in some order, the
    same one for every later use of the result.
    """
    ranged = rows.repartitionByRange(*(F.col(name) for name in groups), *order)
    dealt = written(ranged.withColumns({"part": F.spark_partition_id(), "step": value.cast("long")}), "running-total")
    own = Window.partitionBy("part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (dealt.groupBy("part", *groups).agg(F.sum("step").alias("step"))
              .select("part", *groups, F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("offset")))
    return (dealt.withColumn("before", F.coalesce(F.sum("step").over(own), F.lit(0)))
            .join(totals, ["part", *groups])
            .withColumn("before", F.col("before") + F.col("offset")).drop("part", "step", "offset"))
