"""Values and sizes that must not stop a job. All rows are made up for these tests."""

import csv
import io
from decimal import Decimal

from pyspark.sql import functions as F

from biotope.functions.stats import round2
from biotope.operators.grid import read_specs
from biotope.operators.presence import species_cells
from biotope.plans import spatial
from biotope.sources.delimited import split_fields
from tests.conftest import data_dir

GRID = "grid_id int, resolution string, srid int, dx decimal(18,9), dy decimal(18,9), xmin double, ymin double, xmax double, ymax double"


def grids(spark, n):
    half = Decimal("0.5")
    return spark.createDataFrame([(i, "half", 4326, half, half, -2.0, -2.0, 2.0, 2.0) for i in range(1, n + 1)], GRID)


def test_far_out_points_lie_in_no_cell(spark):
    points = [("near", 0.25, 0.25), ("far", 1e7, 0.25), ("lost point", -99123456.0, 0.25), ("endless", float("inf"), 0.25), ("low", 0.25, -1e300)]
    occ = spark.createDataFrame(points, "species string, lon double, lat double")
    assert {r.species for r in species_cells(occ, read_specs(grids(spark, 1))).collect()} == {"near"}


def test_catalogue_of_many_grids(spark):
    assert len(read_specs(grids(spark, 300))) == 300


def test_very_long_quoted_field(spark):
    fields = ["a", 'x,"y",' * 40_000, "", "plain"]
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="").writerow(fields)
    lines = spark.createDataFrame([(out.getvalue(),), ('"broken" x,"y"',), (",b,",)], "line string")
    got = [r.f for r in lines.select(split_fields(F.col("line")).alias("f")).collect()]
    assert got == [fields, None, ["", "b", ""]]


def test_large_statistics_keep_their_value(spark):
    row = spark.range(1).select(round2(F.lit(2e15)).alias("big"), round2(F.lit(float("nan"))).alias("nan")).first()
    assert row.big == Decimal("2000000000000000.00") and row.nan is None


def test_earlier_result_outlives_a_second_call(spark):
    first = spatial.grid_geojson(spark, data_dir("sf0.001"))
    rows = first.count()
    spatial.grid_geojson(spark, data_dir("sf0.01"))
    assert first.count() == rows > 0
