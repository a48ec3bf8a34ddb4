"""CSV parsing, record checks, numeric coercion, batch appends and the
whole warehouse load."""

import csv
import datetime
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from biotope.operators import loading
from biotope.operators.loading import append_batch, append_batches, append_new
from biotope.plans import ingest
from biotope.sources.delimited import read_delimited
from conftest import data_dir

NAMES = ["record_id", "lat", "lon", "altitude", "uncertainty", "locality", "species"]


def _columns(spark, names=NAMES):
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, column_name string")


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, "f.csv", l) for i, l in enumerate(lines)], "line_id long, file_name string, line string")


def _python_fields(line, n):
    """Fields by Python's csv module in strict mode, or None."""
    try:
        rows = list(csv.reader([line], strict=True))
    except csv.Error:
        return None
    if len(rows) != 1 or len(rows[0]) != n:
        return None
    return rows[0]


def test_csv_ingest_matches_python_csv_on_the_delivery(spark):
    base = data_dir("sf0.01")
    got = ingest.csv_ingest_job(spark, base).toPandas()
    names = pq.read_table(os.path.join(base, "csv_columns.parquet")).to_pandas().sort_values("position").column_name.tolist()
    lines = pq.read_table(os.path.join(base, "csv_lines.parquet")).to_pandas()
    want = {}
    for line_id, line in zip(lines.line_id, lines.line):
        f = _python_fields(line, len(names))
        if f is not None and not any('"' in v for v, raw in zip(f, line.split(",")) if not raw.startswith('"')):
            want[int(line_id)] = f
    assert list(got.columns) == ["line_id", *names]
    assert set(got.line_id.astype(int)) == set(want)
    for row in got.itertuples(index=False):
        assert list(row[1:]) == want[int(row[0])]


def test_quoting_rules(spark):
    # made-up lines for the test: quoted commas, doubled quotes, empty and
    # broken fields
    lines = [
        '"a1","1.5","2","3","4","x, y","Aus bus"',
        '"a2","","","","","say ""hi""","Aus"',
        'a3,,,,,,',
        '"a4","1","2","3","4","open quote,"Aus"',
        '"a5","1","2"',
        '"a6","1","2","3","4","x","Aus","extra"',
        '"a7","1","2","3","4","ab"c","Aus"',
    ]
    rows = {r.line_id: r for r in read_delimited(_lines(spark, lines), _columns(spark)).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].locality == "x, y" and rows[1].lat == "1.5"
    assert rows[2].locality == 'say "hi"' and rows[2].lat == ""
    assert rows[3].record_id == "a3" and rows[3].species == ""


def test_reject_reasons_and_coercion(spark):
    long_text = "x" * 1025
    # made-up lines for the test, one per kind of defect
    lines = [
        '"ok","12.0"," -3.5 ","40","100","here","Aus bus"',
        '"nan","NaN","","","","here","Aus"',
        '"bad","abc","-99,5","40000","1.5","here","Aus"',
        '"","N/A","1","12.0","x","here","Aus"',
        f'"long","1","1","1","1","{long_text}","{"y" * 201}"',
        '"short","1"',
    ]
    lf = _lines(spark, lines)
    cols = _columns(spark)
    checked = {r.line_id: (r.accepted, list(r.reasons)) for r in ingest.validated(lf, NAMES).collect()}
    assert checked == {
        1: (True, []),
        2: (True, []),
        3: (False, ["lat", "lon", "altitude", "uncertainty"]),
        4: (False, ["lat", "uncertainty", "record_id"]),
        5: (False, ["locality", "species"]),
        6: (False, ["parse"]),
    }
    from biotope.operators.validate import coerce_numbers

    nums = {r.line_id: r for r in coerce_numbers(read_delimited(lf, cols)).collect()}
    assert nums[1].lat == 12.0 and nums[1].lon == -3.5 and nums[1].altitude == 40 and nums[1].uncertainty == 100
    assert nums[2].lat is None and nums[2].lon is None and nums[2].altitude is None
    assert nums[3].lat is None and nums[3].lon is None and nums[3].altitude is None and nums[3].uncertainty is None
    assert nums[4].altitude == 12


def test_build_warehouse_counts_add_up_and_rerun_is_stable(spark):
    base = data_dir("sf0.01")
    lines = spark.read.parquet(os.path.join(base, "csv_lines.parquet"))
    columns = spark.read.parquet(os.path.join(base, "csv_columns.parquet"))
    first = {r.outcome: r.lines for r in ingest.build_warehouse(lines, columns, "wh_test_").collect()}
    assert sum(first.values()) == lines.count()
    from biotope.sources.sinks import read_table

    before = sorted(read_table(spark, "wh_test_occurrences").select("line_id", "species_id").collect())
    second = {r.outcome: r.lines for r in ingest.build_warehouse(lines, columns, "wh_test_").collect()}
    after = sorted(read_table(spark, "wh_test_occurrences").select("line_id", "species_id").collect())
    assert first == second and before == after
    assert read_table(spark, "wh_test_raw_records").count() == first["accepted"]


def test_append_keeps_first_arrival_and_replay_adds_nothing(spark, tmp_path):
    t = datetime.datetime
    schema = "record_id string, batch_no int, loaded_at timestamp_ntz, species string"
    # made-up records: r1 is re-sent in a later batch with another species
    rows = [
        ("r1", 1, t(2024, 1, 1), "Aus"),
        ("r1", 1, t(2024, 1, 1), "Aus"),
        ("r2", 1, t(2024, 1, 2), "Bus"),
        ("r1", 2, t(2024, 1, 8), "Cus"),
        ("r3", 2, t(2024, 1, 3), "Dus"),
    ]
    recs = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "table")
    append_batches(recs, path, str(tmp_path / "staging"))
    got = sorted((r.record_id, r.batch_no, r.species) for r in spark.read.parquet(path).collect())
    assert got == [("r1", 1, "Aus"), ("r2", 1, "Bus"), ("r3", 2, "Dus")]
    append_batch(recs.where(F.col("batch_no") == 2), path)
    assert spark.read.parquet(path).count() == 3


def test_append_broadcasts_no_ids(spark, tmp_path):
    """Deliveries of any size are appended without gathering their ids on the driver."""
    schema = "record_id string, batch_no int, loaded_at timestamp_ntz, species string"
    # made-up records: batch b has the ids from 50 * b on, half of them again
    rows = [(f"r{i}", b, datetime.datetime(2024, 1, b), f"s{b}") for b in (1, 2, 3) for i in range(50 * b, 50 * b + 100)]
    recs = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "table")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        for n in range(2):
            append_batches(recs, path, str(tmp_path / f"staging{n}"))
            append_batch(recs.where("batch_no = 3"), path)
            got = sorted((int(r.record_id[1:]), r.batch_no) for r in spark.read.parquet(path).collect())
            assert got == [(i, max(1, i // 50 - 1)) for i in range(50, 250)]
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_batches_are_appended_without_a_join(spark, tmp_path, monkeypatch):
    """Each append only reads the new rows of its delivery, also where whole batches are known."""
    appended, plans = [], []

    def seen(batch, *args, **options):
        appended.append(sorted(r.record_id or "" for r in batch.collect()))
        plans.append(batch._jdf.queryExecution().optimizedPlan().toString())
        append_new(batch, *args, **options)

    monkeypatch.setattr(loading, "append_new", seen)
    t = datetime.datetime
    schema = "record_id string, batch_no int, loaded_at timestamp_ntz, species string"
    # made-up records: r1 comes three times, batch 10 brings nothing new, and some have no id
    rows = [
        ("r1", 2, t(2024, 1, 2), "Bus"),
        ("r1", 2, t(2024, 1, 2), "Aus"),
        ("r1", 10, t(2024, 1, 1), "Cus"),
        ("r2", 9, t(2024, 1, 9), None),
        ("r1", 11, t(2024, 1, 11), "Aus"),
        (None, 9, t(2024, 1, 9), "Dus"),
        (None, 11, t(2024, 1, 11), "Dus"),
        (None, 11, t(2024, 1, 11), "Dus"),
    ]
    recs = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "table")
    assert append_batches(recs, path, str(tmp_path / "staging")) == [2, 9, 10, 11]
    got = sorted((r.record_id or "", r.batch_no, r.species) for r in spark.read.parquet(path).collect())
    assert got == [("", 9, "Dus"), ("", 11, "Dus"), ("r1", 2, "Aus"), ("r2", 9, None)]
    more = recs.where("record_id = 'r1'").unionByName(spark.createDataFrame([("r3", 1, t(2024, 1, 1), "Eus")], schema))
    assert append_batches(more, path, str(tmp_path / "again")) == [1, 2, 10, 11]
    assert spark.read.parquet(path).count() == 5
    assert appended == [["r1"], ["", "r2"], [], [""], ["r3"], [], [], []]
    assert not any("Join" in p for p in plans)
    assert append_batches(recs.limit(0), path, str(tmp_path / "none")) == []
