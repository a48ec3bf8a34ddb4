"""Record and variable filters used by presence and niche jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.functions.dates import collection_year
from biotope.operators.records import has_point


def fossil_filter(occ: DataFrame, include_fossils: bool = True) -> DataFrame:
    """With fossils excluded keep only ``fossil = 'NO'`` exactly, so 'no',
    '', 'SI' and NULL are dropped; otherwise keep everything."""
    return occ if include_fossils else occ.where(F.col("fossil") == "NO")


def dated_filter(occ: DataFrame, include_undated: bool = True) -> DataFrame:
    """Without undated records keep rows whose date text is not '' (NULL
    counts as ''); any other text, junk included, counts as dated."""
    if include_undated:
        return occ
    return occ.where(F.coalesce(F.col("event_date"), F.lit("")) != "")


def year_range_filter(occ: DataFrame, lo: int, hi: int, include_undated: bool = False) -> DataFrame:
    """Keep rows whose collection year lies in [lo, hi]; an unreadable year
    matches no range. With ``include_undated`` also keep '' and NULL dates."""
    year = collection_year(F.col("event_date"))
    cond = year.between(lo, hi)
    if include_undated:
        cond = cond | (F.coalesce(F.col("event_date"), F.lit("")) == "")
    return occ.where(cond)


def min_records_filter(occ: DataFrame, min_records: int) -> DataFrame:
    """(species, records) of species with strictly more than ``min_records``
    georeferenced records; a partial-then-final count per species."""
    counts = occ.where(has_point()).groupBy("species").agg(F.count(F.lit(1)).alias("records"))
    return counts.where(F.col("records") > min_records)
