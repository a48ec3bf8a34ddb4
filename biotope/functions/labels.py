"""Readable names of raster bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Degree sign used in temperature labels (U+00BA, as stored in the source labels).
DEGREE = "º"


def bin_label(
    layer: str = "layer", label: str = "label", tag: str = "tag", type_col: str = "type", prefix: str | None = None
) -> Column:
    """Categorical bins (type 1) are named by their layer. Otherwise the tag
    ``lo:hi`` is cut to the integer part of each side; precipitation bins
    (label containing 'Precipit') read ``<layer> lo mm - hi mm``, others are
    tenths of a degree and read ``<layer> lo/10 ºC - hi/10 ºC``, numbers with
    two decimals. ``prefix`` names the column that starts the text (the layer
    by default)."""
    head = F.col(prefix or layer)
    parts = F.split(F.col(tag), ":", -1)

    def whole(i: int) -> Column:
        return F.split_part(F.get(parts, i), F.lit("."), F.lit(1)).try_cast("decimal(20,2)")

    lo, hi = whole(0), whole(1)
    is_rain = F.col(label).contains("Precipit")
    ten = F.lit(10).cast("decimal(3,0)")

    def num(v: Column) -> Column:
        # plain text with two decimals and no digit grouping
        return F.round(v, 2).cast("decimal(20,2)").cast("string")

    rain = F.concat(head, F.lit(" "), num(lo), F.lit(" mm - "), num(hi), F.lit(" mm"))
    temp = F.concat(head, F.lit(" "), num(lo / ten), F.lit(f" {DEGREE}C - "), num(hi / ten), F.lit(f" {DEGREE}C"))
    return F.when(F.col(type_col) == 1, F.col(layer)).when(is_rain, rain).otherwise(temp)
