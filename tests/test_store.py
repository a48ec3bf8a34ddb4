"""The growing record store, and result tables dropped by name."""

import csv

from pyspark.sql import functions as F

from biotope.operators.records import RANKS
from biotope.plans import ingest
from biotope.plans.catalog import species_surrogate_id_job
from biotope.plans.inputs import Inputs
from biotope.sources.sinks import drop_result, has_result, write_result
from conftest import data_dir


def store_of(spark, base, folder):
    store = ingest.RecordStore(spark, str(folder))
    store.add(ingest.first_arrivals(Inputs(spark, base).records), "stock")
    return store


def test_update_counts_new_records_and_keeps_ids(spark, tmp_path):
    base = data_dir("sf0.01")
    inp = Inputs(spark, base)
    got = ingest.warehouse_update(spark, base).collect()
    names = [r.column_name for r in inp.csv_columns.orderBy("position").collect()]
    accepted = {r.line_id for r in ingest.reject_invalid_job(spark, base).where("accepted").collect()}
    stock = {r.record_id: tuple(r[c] or "" for c in RANKS) for r in ingest.first_arrivals(inp.records).collect()}
    new = {}
    for line in sorted(inp.csv_lines.collect(), key=lambda r: r.line_id):
        if line.line_id in accepted:
            fields = dict(zip(names, next(csv.reader([line.line]))))
            if fields["record_id"] not in stock:
                new.setdefault(fields["record_id"], tuple(fields[c] for c in RANKS))
    counts = {}
    for added, lineages in ((0, stock.values()), (1, new.values())):
        for lineage in lineages:
            both = counts.setdefault(lineage, [0, 0])
            both[0] += 1
            both[1] += added
    assert {tuple(r[c] for c in RANKS): (r.records, r.new_records) for r in got} == {k: tuple(v) for k, v in counts.items()}
    ids = {tuple(r[c] for c in RANKS): r.species_id for r in got}
    known = {tuple(r[c] for c in RANKS): r.species_id for r in species_surrogate_id_job(spark, base).collect()}
    assert {k: v for k, v in ids.items() if k in known} == known
    assert sorted(ids.values()) == list(range(1, len(ids) + 1))
    fresh = [k for k in sorted(ids, key=ids.get) if k not in known]
    assert fresh and fresh == sorted(fresh)
    assert {tuple(r[c] for c in RANKS) for r in got if r.is_new} == set(fresh)


def test_repeated_delivery_changes_nothing(spark, tmp_path):
    base = data_dir("sf0.001")
    inp = Inputs(spark, base)
    store = store_of(spark, base, tmp_path / "store")
    states = []
    for _ in range(2):
        store.add_lines(inp.csv_lines, inp.csv_columns, "week1")
        states.append(sorted(store.catalogue("week1").collect()))
    assert states[0] == states[1] and any(r.new_records for r in states[0])
    rejected = spark.read.parquet(str(tmp_path / "store" / "rejected_lines"))
    assert rejected.count() == rejected.select("line_id").distinct().count() > 0
    assert rejected.where(F.size("reasons") == 0).count() == 0


def test_result_tables_are_dropped_by_name(spark):
    one, two = spark.range(3), spark.range(5)
    first = write_result(one, "made_up_result")
    other = write_result(two, "other_result")
    write_result(two, "made_up_result")
    assert first.count() == 3 and spark.table("made_up_result").count() == 5
    drop_result(spark, "made_up_result")
    drop_result(spark, "made_up_result")
    drop_result(spark, "never_there")
    assert not has_result(spark, "made_up_result") and spark.table("other_result").count() == other.count() == 5
    write_result(one, "made_up_result")
    assert spark.table("made_up_result").count() == 3
    for name in ("made_up_result", "other_result"):
        drop_result(spark, name)
