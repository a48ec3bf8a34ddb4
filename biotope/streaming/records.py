"""Streaming ingestion of delivered records and of the presence they give.

Everything a stream knows lives in one state folder, so a job that is stopped and
called again goes on where it was and reads only new files:

* ``progress``: Spark's record of the files read so far;
* ``records``: the first-arrived version of each record;
* ``presence``: per species, cell and batch, how many of these records lie there.

Both tables are kept in parts by the hash of their key (:class:`PartedTable`). A
micro-batch rewrites only the parts it changes. Where a late delivery turns out
to have arrived first, the version it replaces takes its cells back.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from biotope.operators.grid import GridSpec, points_to_cells
from biotope.operators.records import first_arrivals, georeferenced
from biotope.session import stored
from biotope.sources.sinks import finished_folders

PARTS = 64


class PartedTable:
    """A table in hashed parts, each with a new version for every epoch that changes it.

    The current table is the latest version of each part. An epoch that is
    repeated after a failure starts from the versions before it and writes its
    own again, so nothing is lost or counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: Sequence[str], parts: int = PARTS):
        self.spark, self.folder, self.schema, self.key, self.parts = spark, folder, schema, list(key), parts

    def read(self, before: int | None = None) -> DataFrame:
        """The current table, or its state before an epoch."""
        return self._rows(self._latest(before).values())

    def _latest(self, before: int | None) -> dict[int, str]:
        """The folder of each part's latest version, before an epoch if one is given."""
        latest: dict[int, tuple[int, str]] = {}
        for epoch_folder in finished_folders(self.spark, self.folder):
            epoch = int(epoch_folder.rpartition("=")[2])
            if before is not None and epoch >= before:
                continue
            for path in finished_folders(self.spark, epoch_folder, marked=False):
                part = int(path.rpartition("=")[2])
                latest[part] = max(latest.get(part, (-1, "")), (epoch, path))
        return {part: path for part, (_, path) in latest.items()}

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        if not folders:
            # The limit shows the optimizer that it is empty, so joins with it read nothing.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def update(self, epoch: int, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Replace the parts that ``changes`` touches by ``merge(current, changes)``,
        which must keep at least one row of each: without one, the part stays as it was.

        ``changes`` are computed once and returned as stored rows. An empty table
        takes them as they are, without a merge.
        """
        part = F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int")
        latest = self._latest(epoch)
        merged = changes
        if latest:
            changes = stored(changes, "changes")
            touched = [r.part for r in changes.select(part.alias("part")).distinct().collect()]
            merged = merge(self._rows(latest[p] for p in touched if p in latest), changes)
        merged = merged.select(*self.schema.names).withColumn("part", part)
        merged.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{self.folder}/epoch={epoch}")
        return changes if latest else self.read(before=epoch + 1)


def record_source(spark: SparkSession, files: str, bytes_per_trigger: int = 4 << 30) -> DataFrame:
    """A streaming read of the Parquet files and folders of Parquet files whose path
    matches ``files`` (new ones are picked up as they land), with the schema taken
    from those already there.

    A micro-batch takes files up to ``bytes_per_trigger``. Each one rewrites the
    parts of the tables that it changes, so a delivery in many small files must
    not become as many micro-batches.
    """
    schema = spark.read.parquet(files).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(files)


PRESENCE = "species string, cell long, batch_no int, n long"


class RecordStream:
    """A stream of delivered records and the tables that it keeps in ``state``.

    With ``specs`` it keeps presence on these grids too. Calling :meth:`run` again,
    also from another session, continues from the saved progress.
    """

    def __init__(self, source: DataFrame, state: str, specs: Sequence[GridSpec] = (), key: str = "record_id"):
        spark = source.sparkSession
        self.source, self.state, self.specs, self.key = source, state, specs, key
        self.table = PartedTable(spark, os.path.join(state, "records"), source.schema, [key])
        self.counts = PartedTable(spark, os.path.join(state, "presence"), StructType.fromDDL(PRESENCE), ["species", "cell"])

    def run(self, available_now: bool = True) -> StreamingQuery:
        """Start reading; with ``available_now`` it takes what is there and stops."""
        writer = self.source.writeStream.foreachBatch(self._take).option("checkpointLocation", os.path.join(self.state, "progress"))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()

    def records(self) -> DataFrame:
        """The first-arrived version of each record read so far."""
        return self.table.read()

    def presence(self) -> DataFrame:
        """``species``, ``cell`` and ``first_batch``, the earliest batch with a record there."""
        return self.counts.read().where("n > 0").groupBy("species", "cell").agg(F.min("batch_no").alias("first_batch"))

    def _take(self, batch: DataFrame, epoch: int) -> None:
        ids = batch.select(self.key).distinct()
        known = stored(self.table.read(before=epoch).join(ids, self.key, "left_semi").select(*batch.columns), "known")
        first = first_arrivals(known.unionByName(batch), self.key)
        first = self.table.update(epoch, first, lambda table, new: table.join(new.select(self.key), self.key, "left_anti").unionByName(new))
        if self.specs:
            change = _total(self._cells(first, 1).unionByName(self._cells(known, -1))).where("n <> 0")
            # A count that falls to 0 stays in the table, so its part gets a new version.
            self.counts.update(epoch, change, lambda table, new: _total(table.unionByName(new)))

    def _cells(self, records: DataFrame, weight: int) -> DataFrame:
        points = georeferenced(records).select(F.coalesce("species", F.lit("")).alias("species"), "batch_no", "lon", "lat")
        return points_to_cells(points, self.specs).select("species", "cell", "batch_no", F.lit(weight).cast("long").alias("n"))


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("species", "cell", "batch_no").agg(F.sum("n").alias("n"))
