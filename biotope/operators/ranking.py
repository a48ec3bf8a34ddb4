"""Distributed global ranks, equal-count tiles and modular folds.

An unpartitioned ``row_number`` or ``ntile`` moves every row to one task. Here
the sort key is first mapped to a coarse *bucket* that is monotone in the sort
order; a small table of per-bucket counts gives each bucket its starting
offset, and rows are numbered within their bucket in parallel. Only the
bucket-count table (one row per bucket) is ever ordered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    buckets: Sequence[Column],
    partition: Sequence[str] = (),
    name: str = "pos",
    with_total: bool = False,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within
    ``partition``. ``buckets`` must be non-decreasing along ``order`` (for
    example a prefix of the sort key, or a coarsened key), so that buckets
    sorted among themselves preserve the row order."""
    partition = list(partition)
    bcols = [f"_bk{i}" for i in range(len(buckets))]
    b = df.withColumns({c: e for c, e in zip(bcols, buckets)})
    counts = b.groupBy(*partition, *bcols).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*partition).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if with_total:
        offsets = offsets.withColumn("_total", F.sum("_cnt").over(Window.partitionBy(*partition)))
    offsets = offsets.drop("_cnt")
    local = Window.partitionBy(*partition, *bcols).orderBy(*order)
    # Rows without a value in a key have a place in the order too.
    keys = partition + bcols
    offsets = offsets.withColumnsRenamed({c: f"_of_{c}" for c in keys})
    same = reduce(and_, (b[c].eqNullSafe(offsets[f"_of_{c}"]) for c in keys))
    placed = b.join(offsets, same).drop(*(f"_of_{c}" for c in keys))
    ranked = placed.withColumn(name, (F.col("_off") + F.row_number().over(local)).cast("long"))
    out = ranked.drop(*bcols, "_off")
    if with_total:
        out = out.withColumnRenamed("_total", f"{name}_total")
    return out


def tile_of(pos: Column, total: Column, k: int) -> Column:
    """Equal-count tile 1..k of position ``pos`` among ``total`` rows, as
    ``ntile(k)``: the first ``total mod k`` tiles hold one row more."""
    q = F.floor(total / k).cast("long")
    r = (total - q * k).cast("long")
    big = r * (q + 1)
    first = F.floor((pos - 1) / (q + 1)) + 1
    rest = r + F.floor((pos - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(pos <= big, first).otherwise(rest).cast("int")


def seeded_order_key(seed: int, cell: Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<cell>'``: a reproducible shuffle key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), cell.cast("string")))
