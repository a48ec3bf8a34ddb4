"""Running totals over tables of any size, without ordering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that the values of a hash are cut into.
HASH_RANGES = 1024


def hash_range(key: Column) -> Column:
    """Number of the range that a 64-bit hash lies in; it never falls as the hash grows."""
    return F.floor(key / (2.0**64 / HASH_RANGES)).cast("int")


def running_total(df: DataFrame, value: str, name: str, order: Sequence[str], ranges: Column, group: Sequence[str] = (), until: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row of its group.

    Rows are ordered by ``order``; ``ranges`` cuts that order into consecutive
    ranges. Their sums form a small table that gives each range its start, and
    the rows are summed range by range in parallel. ``group`` and ``ranges``
    must not be NULL. Ranges that start at a total of ``until`` or later are left
    out before their rows are sorted. ``df`` is read twice.
    """
    cut = df.withColumn("_range", ranges)
    key = [*group, "_range"]
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(*key).agg(F.sum(value).alias("_sum")).withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    if until is not None:
        starts = starts.where(F.col("_start") < until)
    inside = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return cut.join(starts.drop("_sum"), key).withColumn(name, total.cast("long")).drop("_range", "_start")
