"""Incremental loading of delivered record batches.

A record table only grows: a delivered batch adds the records whose id is not
in the table yet, each in its first-arrived version, and replaying a batch
adds nothing. Appends go through Spark's file commit protocol, so a failed
task or a lost executor never leaves half a batch visible.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from biotope.operators.records import first_arrivals
from biotope.sources.sinks import finished_folders, folder_bytes

# An appended batch is written in files of at most about this size.
FILE_BYTES = 16 << 20


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed table is at ``path`` (its success marker is
    there), checked through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def append_batch(batch: DataFrame, path: str, key: str = "record_id") -> None:
    """Append the first-arrived version of each new ``key`` of ``batch`` to
    the Parquet table at ``path``. Ids already stored are skipped, so the first
    arrival always wins and a replayed batch adds nothing."""
    append_new(first_arrivals(batch, key), path, key)


def append_new(batch: DataFrame, path: str, key: str = "record_id", checked: bool = False) -> None:
    """Append the rows of ``batch``, one per ``key``, whose ``key`` isn't in the table yet.

    With ``checked`` the batch has no such ids any more, and nothing is looked up.
    All ids are dealt out to the tasks by hash: broadcasting them would gather each
    delivery's ids on the driver, more of them the larger it is.
    """
    spark = batch.sparkSession
    if not checked and table_exists(spark, path):
        known = spark.read.parquet(path).select(key).join(batch.select(key).hint("shuffle_hash"), key, "left_semi")
        batch = batch.join(known.hint("shuffle_hash"), key, "left_anti")
    batch.write.mode("append").parquet(path)


def known_by_turn(deliveries: DataFrame, path: str, batch_col: str, key: str) -> DataFrame:
    """The ``key`` and ``batch_col``, each pair once, of all ``deliveries`` whose id
    the table at ``path`` holds once the batches before it are appended: it is there
    already, or an earlier batch brings it."""
    spark = deliveries.sparkSession
    ids = deliveries.select(key, batch_col).distinct()
    if table_exists(spark, path):
        ids = ids.unionByName(spark.read.parquet(path).select(key, F.lit(None).cast(ids.schema[batch_col].dataType).alias(batch_col)))
    turn = F.row_number().over(Window.partitionBy(key).orderBy(F.col(batch_col).asc_nulls_first()))
    return ids.withColumn("_turn", turn).where((F.col("_turn") > 1) & F.col(batch_col).isNotNull()).drop("_turn")


def append_batches(
    records: DataFrame,
    path: str,
    staging: str,
    batch_col: str = "batch_no",
    key: str = "record_id",
) -> list:
    """Apply the delivered batches in ``batch_col`` order, one append each,
    and return the batch numbers applied.

    The records are first laid out once in ``staging`` with one folder per
    batch and one version per id in each, so an append reads only its own
    delivery instead of rescanning the whole input. The ids that the table will
    hold by each batch's turn are found for all batches at once and marked there,
    so an append only leaves out the marked rows, without a join.
    """
    spark = records.sparkSession
    known = known_by_turn(records, path, batch_col, key).withColumn("_known", F.lit(True))
    # Ranking the versions leaves them dealt out and sorted by batch and id. So a merge join
    # moves only the known ids, and the batches' folders need no sort of their own.
    marked = first_arrivals(records, [batch_col, key]).join(known.hint("merge"), [batch_col, key], "left")
    marked.write.mode("overwrite").partitionBy(batch_col).parquet(staging)
    deliveries = spark.read.schema(marked.schema).option("basePath", staging)
    turns = batch_folders(spark, staging, records.schema[batch_col].dataType)
    for _, folder in turns:
        # The layout leaves many small files; they are put together without a shuffle.
        files = 1 + folder_bytes(spark, folder) // FILE_BYTES
        new = deliveries.parquet(folder).where(F.col("_known").isNull()).coalesce(files)
        append_new(new.select(*records.columns), path, key, checked=True)
    return [batch for batch, _ in turns]


def batch_folders(spark: SparkSession, staging: str, kind: DataType) -> list[tuple]:
    """The batches laid out in ``staging``, in order, each with its folder. Their
    numbers are taken from the folders' names, so no rows are read."""
    folders = [(unquote(f.rpartition("=")[2]), f) for f in finished_folders(spark, staging, marked=False)]
    listed = spark.createDataFrame(folders, "batch string, folder string")
    return [tuple(r) for r in listed.withColumn("batch", F.col("batch").cast(kind)).orderBy("batch").collect()]
