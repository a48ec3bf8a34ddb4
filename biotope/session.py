"""Session construction and shared-storage settings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LOCAL_SHUFFLE_PARTITIONS = 8


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    app_name: str = "biotope",
    driver_memory: str = "8g",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for the library's plans.

    Adaptive execution is on so shuffle sizes, skewed joins and broadcast
    conversions are re-planned at run time; the UI is off. Without
    ``shuffle_partitions`` a local session uses a few partitions and a cluster
    keeps its own setting.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is None and is_local(master):
        shuffle_partitions = LOCAL_SHUFFLE_PARTITIONS
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def is_local(master: str) -> bool:
    """Whether a master runs everything in one process on this machine."""
    return master == "local" or master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a session inside one
    process may leave it unset: it then gets a fresh temporary folder, recorded
    in the session so later calls agree. Elsewhere each machine would write to
    its own disk, so an unset folder is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not is_local(spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    chosen = tempfile.mkdtemp(prefix="biotope-ckpt-")
    spark.conf.set("spark.checkpoint.dir", chosen)
    spark.sparkContext.setCheckpointDir(chosen)
    return chosen


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder for one job's output."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


#: Spark's setting for deleting a query's shuffle files at its end.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, free_shuffles: bool = False, folder: str | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder, or in
    ``folder`` below it, and return the stored table.

    Later plans start from its files, so they read only the columns they need,
    know its size, and survive lost executors without computing it again.
    With ``free_shuffles`` the shuffle files of this write are deleted at its end;
    otherwise they stay until the driver collects garbage.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}-{uuid.uuid4().hex}" if folder else scratch_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, None)
    if free_shuffles:
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if free_shuffles:
            spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Give a function like :func:`stored` that frees its shuffles and whose tables
    are deleted when the block ends. Nothing that reads them may leave the block."""
    folder = scratch_path(spark, "passing")
    try:
        yield lambda df, name: stored(df, name, free_shuffles=True, folder=folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
