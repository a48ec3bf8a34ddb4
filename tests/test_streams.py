"""Stream jobs equal the batch result, also when they are stopped and called again."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from biotope.operators.grid import points_to_cells
from biotope.operators.records import first_arrivals, georeferenced
from biotope.plans.inputs import Inputs
from biotope.plans.streams import record_stream_ingest, stream_presence_cells
from biotope.streaming import records as streaming
from compare import assert_same_rows
from conftest import data_dir

COLS = ["record_id", "batch_no", "loaded_at", "updated_on", "species"]


@pytest.fixture
def incoming(spark, tmp_path):
    """A folder to which records are delivered file by file."""
    folder = tmp_path / "incoming"
    folder.mkdir()
    shutil.copy(Path(data_dir("sf0.001")) / "grids.parquet", folder)

    def deliver(records, name):
        records.coalesce(1).write.parquet(str(tmp_path / name))
        (part,) = (tmp_path / name).glob("*.parquet")
        shutil.copy(part, folder / f"specimen_records_{name}.parquet")

    return folder, deliver


def presence(spark, records):
    points = georeferenced(first_arrivals(records)).select(F.coalesce("species", F.lit("")).alias("species"), "batch_no", "lon", "lat")
    cells = points_to_cells(points, Inputs(spark, data_dir("sf0.001")).specs(1))
    return cells.groupBy("species", "cell").agg(F.min("batch_no").alias("first_batch"))


def test_restart_reads_only_new_files(spark, tmp_path, incoming):
    """Later batches come first, so the second delivery replaces many versions."""
    folder, deliver = incoming
    records = spark.read.parquet(data_dir("sf0.001") + "/specimen_records.parquet")
    state = str(tmp_path / "state")
    deliver(records.where("batch_no > 26"), "b")
    record_stream_ingest(spark, str(folder), state)
    deliver(records.where("batch_no <= 26"), "a")
    for _ in range(2):
        got = record_stream_ingest(spark, str(folder), state)
    assert_same_rows(got.toPandas(), first_arrivals(records).select(*COLS).toPandas())
    assert len(list((tmp_path / "state" / "records").glob("epoch=*"))) == 2


def test_late_first_arrival_moves_its_record(spark, tmp_path, incoming):
    folder, deliver = incoming
    records = spark.read.parquet(data_dir("sf0.001") + "/specimen_records.parquet")
    some = records.where("batch_no between 10 and 20")
    state = str(tmp_path / "state")
    deliver(some, "b")
    before = stream_presence_cells(spark, str(folder), state).toPandas()
    assert_same_rows(before, presence(spark, some).toPandas())
    late = first_arrivals(some).where("lon between -110 and -40").limit(300).withColumns({"batch_no": F.lit(1), "lon": F.col("lon") + 3})
    deliver(late, "a")
    after = stream_presence_cells(spark, str(folder), state).toPandas()
    assert_same_rows(after, presence(spark, some.unionByName(late)).toPandas())
    gone = set(zip(before.species, before.cell)) - set(zip(after.species, after.cell))
    assert gone


def made_up(spark, rows):
    """Made-up records of (record_id, batch_no, day loaded, species, lon), all at latitude 10."""
    records = spark.createDataFrame(rows, "record_id string, batch_no int, day int, species string, lon double")
    loaded = F.expr("cast(date_add(date'2024-01-01', day) as timestamp_ntz)")
    return records.select("record_id", "batch_no", loaded.alias("loaded_at"), F.lit(None).cast("date").alias("updated_on"), "species", "lon", F.lit(10.0).alias("lat"))


def test_versions_are_ranked_once_in_each_micro_batch(spark, tmp_path, incoming, monkeypatch):
    """Versions in one delivery and in the table compete together. Records without
    an id are never taken for stored ones."""
    ranked = []
    monkeypatch.setattr(streaming, "first_arrivals", lambda rows, key: ranked.append(key) or first_arrivals(rows, key))
    folder, deliver = incoming
    state = str(tmp_path / "state")
    deliver(made_up(spark, [("r1", 2, 8, "Bus", -80.5), ("r1", 2, 8, "Bus", -80.5), ("r2", 2, 8, "Cus", -80.5), ("r3", 2, 8, None, None), (None, 2, 8, "Dus", -80.5)]), "b")
    stream_presence_cells(spark, str(folder), state)
    # r1 comes again at the same time with a smaller text, r2 earlier, r3 later.
    deliver(made_up(spark, [("r1", 2, 8, "Aus", -80.5), ("r2", 1, 1, "Eus", -80.5), ("r2", 1, 2, "Fus", -80.5), ("r3", 3, 9, "Gus", -80.5), (None, 3, 9, "Dus", -80.5)]), "a")
    got = stream_presence_cells(spark, str(folder), state)
    assert {(r.species, r.first_batch) for r in got.collect()} == {("Aus", 2), ("Eus", 1), ("Dus", 2)}
    kept = streaming.RecordStream(streaming.record_source(spark, f"{folder}/specimen_records*"), state).records()
    assert sorted((r.record_id or "", r.batch_no, r.species) for r in kept.collect()) == [("", 2, "Dus"), ("", 3, "Dus"), ("r1", 2, "Aus"), ("r2", 1, "Eus"), ("r3", 2, None)]
    assert len(ranked) == 2


def test_an_empty_table_takes_changes_without_a_merge(spark, tmp_path):
    counts = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "name string, n long")
    table = streaming.PartedTable(spark, str(tmp_path / "counts"), counts.schema, ["name"])
    merges = []

    def merge(current, changes):
        merges.append(sorted(current.collect()))
        return current.join(changes.select("name"), "name", "left_anti").unionByName(changes)

    assert table.read().count() == 0
    table.update(0, counts.limit(0), merge)
    assert table.read().count() == 0
    # An epoch that is repeated replaces what it wrote before.
    for _ in range(2):
        assert {*table.update(1, counts, merge).collect()} == {*counts.collect()}
    assert merges == []
    change = spark.createDataFrame([("b", 5)], counts.schema)
    assert table.update(2, change, merge).collect() == [("b", 5)]
    assert merges == [[("b", 2)]]
    assert {*table.read().collect()} == {("a", 1), ("b", 5), (None, 3)}


@pytest.fixture
def parted(spark, tmp_path):
    """The record table as large ones come: a folder of part files."""
    records = spark.read.parquet(data_dir("sf0.001") + "/specimen_records.parquet")
    folder = tmp_path / "delivered"
    records.repartition(5).write.parquet(str(folder / "specimen_records.parquet"))
    shutil.copy(Path(data_dir("sf0.001")) / "grids.parquet", folder)
    return str(folder), records


def test_records_from_a_folder_of_files(spark, tmp_path, parted):
    """One micro-batch takes all the small files."""
    folder, records = parted
    got = record_stream_ingest(spark, folder, str(tmp_path / "state"))
    assert_same_rows(got.toPandas(), first_arrivals(records).select(*COLS).toPandas())
    assert len(list((tmp_path / "state" / "records").glob("epoch=*"))) == 1


def test_presence_from_a_folder_of_files(spark, tmp_path, parted):
    folder, records = parted
    got = stream_presence_cells(spark, folder, str(tmp_path / "state"))
    assert_same_rows(got.toPandas(), presence(spark, records).toPandas())
