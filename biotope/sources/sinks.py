"""Result tables and exported documents.

Tables are Parquet folders under a warehouse folder. The folder is read from
the session setting ``biotope.warehouse.dir``; when unset it lives below the
shared checkpoint folder the cluster names in ``spark.checkpoint.dir``. A
write replaces the whole table, so re-running a job leaves the same table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from biotope.session import checkpoint_dir

WAREHOUSE_SETTING = "biotope.warehouse.dir"


def warehouse_dir(spark: SparkSession) -> str:
    configured = spark.conf.get(WAREHOUSE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    path = os.path.join(checkpoint_dir(spark), "warehouse")
    spark.conf.set(WAREHOUSE_SETTING, path)
    return path


def stream_state(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which stream job ``name`` keeps its progress and tables for
    the input ``source``, the same on every call with the same warehouse folder."""
    return os.path.join(warehouse_dir(spark), "streams", f"{name}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}")


def table_path(spark: SparkSession, name: str) -> str:
    return os.path.join(warehouse_dir(spark), name)


def write_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    path: str | None = None,
) -> DataFrame:
    """Replace table ``name`` with ``df`` and return the stored table.

    ``cluster_by`` range-partitions and sorts the rows so Parquet row-group
    statistics prune lookups on those columns (the role indexes play in a
    database); ``partition_by`` makes one folder per value.
    """
    spark = df.sparkSession
    target = path or table_path(spark, name)
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def write_run(df: DataFrame, name: str, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a table in a folder of this run's own, below the warehouse
    folder, and return the stored table. Later runs leave it as it is."""
    return write_table(df, name, cluster_by=cluster_by, path=run_path(df.sparkSession, name))


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's version of table ``name``."""
    return f"{table_path(spark, name)}/run-{uuid.uuid4().hex}"


_made_here: dict[str, str] = {}


def write_result(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as result table ``name`` of the session's catalogue, in place
    of an earlier one, and return the stored table. The earlier one's rows stay
    in its folder, so results that were returned before remain readable."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    drop_result(df.sparkSession, name, with_data=False)
    df.sparkSession.catalog.createTable(name, path=path, source="parquet")
    _made_here[name] = path
    return df.sparkSession.read.parquet(path)


def has_result(spark: SparkSession, name: str) -> bool:
    """Whether there is a result table ``name`` to read with ``spark.table``."""
    return spark.catalog.tableExists(name)


def drop_result(spark: SparkSession, name: str, with_data: bool = True) -> None:
    """Drop result table ``name``; without such a table nothing happens.

    Its rows are deleted too if this process wrote them. Those of earlier runs
    may still be in use elsewhere and stay in their folder.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    path = _made_here.pop(name, None)
    if path and with_data:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_table(spark: SparkSession, name: str, path: str | None = None) -> DataFrame:
    return spark.read.parquet(path or table_path(spark, name))


def finished_folders(spark: SparkSession, folder: str, marked: bool = True) -> list[str]:
    """The folders named ``key=value`` in ``folder``; with ``marked`` only those
    whose writing was completed. A missing folder has none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(folder)):
        return []
    found = [status.getPath() for status in fs.listStatus(path(folder)) if status.isDirectory()]
    return [f.toString() for f in found if "=" in f.getName() and (not marked or fs.exists(path(f, "_SUCCESS")))]


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all files in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def write_json_lines(df: DataFrame, name: str, path: str | None = None) -> str:
    """Write one JSON document per row (the single string column ``doc``,
    or every column as an object) and return the folder."""
    spark = df.sparkSession
    target = path or run_path(spark, name)
    if df.columns == ["doc"]:
        df.write.mode("overwrite").text(target)
    else:
        df.write.mode("overwrite").json(target)
    return target
