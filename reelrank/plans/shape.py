"""Output shaping: every job returns exactly its documented columns and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shape(df: DataFrame, columns: str) -> DataFrame:
    """Select and cast to ``"name type, name type, ..."`` (Spark DDL types)."""
    out = []
    for part in columns.split(","):
        name, dtype = part.strip().split(" ", 1)
        out.append(F.col(name).cast(dtype.strip()).alias(name))
    return df.select(*out)
