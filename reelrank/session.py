"""Session settings and the shared work folder for written intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the jobs in this package. Adaptive execution lets
# Spark pick broadcast joins from measured sizes, coalesce small partitions and
# split skewed join partitions (one movie can hold a tenth of all ratings).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reelrank",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its
    own; a cluster session without a shared folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="reelrank-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (see :func:`checkpoint_root`)."""
    checkpoint_root(spark)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block give their shuffle files back as soon as they end.

    Otherwise the files stay until the driver's garbage collector finds them,
    and a job of many steps fills the disks with what no step reads again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then read files instead of repeating the work, also after an
    executor is lost.
    """
    path = new_work_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exploded(df: DataFrame) -> DataFrame:
    """``df``, made by exploding rows, for joins that shuffle it.

    Spark takes an exploded table to be as small as the one it came from, and
    would send all of it through the driver to every executor.
    """
    return df.hint("shuffle_merge")


def unpacked(df: DataFrame) -> DataFrame:
    """``df``, read from compressed files, for joins that shuffle it.

    Spark takes rows to be as small as their files. Ids and ratings fill many
    times that in memory, and would all pass through the driver to every executor.
    """
    return df.hint("shuffle_merge")


class StepTable:
    """A table that every step of a loop replaces; only its newest state stays on disk."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._folder, self._step = spark, new_work_dir(spark, name), 0

    def replace(self, df: DataFrame) -> DataFrame:
        """``df``, which may read the state before, written in its place and read back."""
        self._step += 1
        path = f"{self._folder}/{self._step}"
        with shuffles_removed(self._spark):
            df.write.parquet(path)
        if self._step > 1:
            before = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{self._step - 1}")
            before.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(before, True)
        return self._spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would).

    Operators that run pandas code on executors call this once per context.
    Where the package is installed on every executor this is harmless.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_reelrank_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="reelrank-pkg-")
    path = os.path.join(folder, "reelrank.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(path)
    sc._reelrank_shipped = True
