"""Cell-array helpers: concatenation with repeats and set normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def concat_cell_arrays(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per key, all elements of the arrays in ``col`` concatenated, repeats
    kept, sorted ascending; an empty group gives ``[]``.

    Arrays are exploded and gathered again rather than concatenated whole,
    so one oversized array never has to be copied repeatedly.
    """
    exploded = df.select(*keys, F.explode_outer(col).alias("_e"))
    return exploded.groupBy(*keys).agg(F.array_sort(F.collect_list("_e")).alias(col))


def normalize_cells(c: Column) -> Column:
    """Sorted, distinct, NULL-free elements of an array."""
    return F.array_sort(F.array_distinct(F.array_compact(c)))


def shared(a: Column, b: Column) -> Column:
    """Sorted distinct elements present in both arrays."""
    return F.array_sort(F.array_intersect(a, b))


def difference(a: Column, b: Column) -> Column:
    """Sorted distinct elements of ``a`` not in ``b``."""
    return F.array_sort(F.array_except(a, b))
