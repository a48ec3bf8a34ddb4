"""Association statistics, rounding, deciles and SQL functions."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from biotope.functions.stats import epsilon, round2, score
from biotope.operators.ranking import tile_of
from biotope.sql.functions import register_functions


def test_golden_values(spark):
    n = 94544
    a = 1.0 / n
    row = spark.range(1).select(
        round2(epsilon(2079, 460, 1623, n, a)).alias("e"), round2(score(2079, 460, 1623, n, a)).alias("s")
    ).first()
    assert row.e == Decimal("71.64") and row.s == Decimal("2.79")


def test_undefined_statistics_are_null(spark):
    row = spark.range(1).select(epsilon(0, 0, 5, 100, 0.01).alias("e"), score(5, 5, 0, 0, 0.0).alias("s")).first()
    assert row.e is None and row.s is None


def test_rounding_is_half_away_from_zero(spark):
    vals = spark.createDataFrame([(1.005,), (-2.675,), (0.125,)], "v double")
    got = [r.r for r in vals.select(round2(F.col("v")).alias("r")).collect()]
    assert got == [Decimal("1.01"), Decimal("-2.68"), Decimal("0.13")]


def test_sql_functions_agree_with_column_functions(spark):
    register_functions(spark)
    row = spark.sql("SELECT round(epsilon(1.0/94544, 2079, 460, 1623, 94544), 2) AS e, "
                    "round(score(1.0/94544, 2079, 460, 1623, 94544), 2) AS s").first()
    assert (row.e, row.s) == (71.64, 2.79)
    cells = spark.sql("SELECT * FROM regular_grid(0.5, 0.5, -1.0, -1.0, 0.75, 1.0)").collect()
    assert len(cells) == 4 * 4 and sorted(c.cell for c in cells) == list(range(1, 17))
    assert spark.sql("SELECT normalize_cells(array(3L, NULL, 1L, 3L)) AS c").first().c == [1, 3]
    assert spark.sql("SELECT array_intersection(array(5L, 1L, 3L), array(3L, 5L, 7L)) AS c").first().c == [3, 5]


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=1, max_value=59))
def test_tiles_equal_ntile(spark, m):
    from pyspark.sql import Window

    df = spark.range(1, m + 1).select(F.col("id").alias("pos"))
    got = df.select("pos", tile_of(F.col("pos"), F.lit(m), 10).alias("t"), F.ntile(10).over(Window.orderBy("pos")).alias("n"))
    assert all(r.t == r.n for r in got.collect())
