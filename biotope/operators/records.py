"""Specimen-record cleaning: first-arrival deduplication, blanks and points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotope.session import stored

# The seven taxonomic ranks, from kingdom down to species.
RANKS = ["kingdom", "phylum", "class_name", "order_name", "family", "genus", "species"]

# Columns whose missing values are stored as the empty string.
BLANKED_COLUMNS = RANKS + ["infra_category", "project", "event_date"]

# Columns that fix the arrival order of two versions of one record.
ARRIVAL_ORDER = ["batch_no", "loaded_at"]


def arrival_key(df: DataFrame, key: Sequence[str] = ("record_id",)) -> Column:
    """Total arrival order of a row: batch, arrival time, then every other
    column compared as text with NULL after any text."""
    others = [c for c in df.columns if c not in ARRIVAL_ORDER and c not in key]
    parts = [F.col(c) for c in ARRIVAL_ORDER]
    for c in others:
        text = F.col(c).cast("string")
        parts.append(F.struct(text.isNull().alias("n"), text.alias("v")).alias(f"k_{c}"))
    return F.struct(*parts)


def first_arrivals(records: DataFrame, key: str | Sequence[str] = "record_id", columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` (one or more columns): the version that arrived first,
    with ``columns`` (default: all).

    Batch and arrival time settle nearly every id, so the versions are ranked by
    these alone, and only the columns that the plan above needs travel with them;
    each task keeps its own first version before the shuffle. Where several
    versions arrived at the same time and differ in ``columns``, all columns of
    these few ids are compared as text. Such ids are looked for when this
    function is called.
    """
    key = [key] if isinstance(key, str) else list(key)
    columns = list(columns or records.columns)
    slim = records.select(*dict.fromkeys([*key, *ARRIVAL_ORDER, *columns]))
    order = Window.partitionBy(*key).orderBy(*ARRIVAL_ORDER)
    first = slim.withColumn("_place", F.row_number().over(order)).where(F.col("_place") == 1)
    tied = stored(_differing_ties(slim, key), "tied_records")
    if tied.isEmpty():
        return first.select(*columns)
    settled = first.join(tied, key, "left_anti").select(*columns)
    return settled.unionByName(_first_by_all_columns(records.join(tied, key, "left_semi"), key).select(*columns))


def _differing_ties(records: DataFrame, key: list[str]) -> DataFrame:
    """The ids with versions that arrived at the same time but aren't equal."""
    arrival = list(dict.fromkeys([*key, *ARRIVAL_ORDER]))
    values = [c for c in records.columns if c not in arrival]
    # The hash passes over NULLs, so their places are hashed too.
    content = F.xxhash64(*values, *[F.col(c).isNull() for c in values]) if values else F.lit(0)
    versions = records.select(*arrival, content.alias("_content")).groupBy(*arrival)
    spread = versions.agg(F.min("_content").alias("_low"), F.max("_content").alias("_high"))
    return spread.where(F.col("_low") != F.col("_high")).select(*key).dropna().distinct()


def _first_by_all_columns(records: DataFrame, key: list[str]) -> DataFrame:
    row = F.struct(*records.columns)
    picked = records.groupBy(*key).agg(F.min(F.struct(arrival_key(records, key).alias("k"), row.alias("r"))).alias("m"))
    return picked.select(*[F.col("m.r")[c].alias(c) for c in records.columns])


def blank(c: str) -> Column:
    """The column with NULL replaced by the empty string."""
    return F.coalesce(F.col(c), F.lit(""))


def blank_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NULL with '' in the given text columns (default: ranks, infra
    category, project and date); no trimming or case change."""
    cols = [c for c in (cols or BLANKED_COLUMNS) if c in df.columns]
    return df.withColumns({c: blank(c) for c in cols})


def has_point() -> Column:
    """True when both coordinates are present and not NaN (no range check)."""
    lon, lat = F.col("lon"), F.col("lat")
    return lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)


def occurrences(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated records with blanked taxonomy, date and project, reduced to
    ``columns`` (default: all)."""
    return blank_columns(first_arrivals(records, columns=columns))


def georeferenced(occ: DataFrame) -> DataFrame:
    """Occurrences whose point is usable."""
    return occ.where(has_point())


def most_frequent_species(occ: DataFrame) -> DataFrame:
    """One-row frame: the species text with most records (ties: smallest)."""
    counts = occ.groupBy("species").agg(F.count(F.lit(1)).alias("records"))
    return counts.orderBy(F.desc("records"), F.asc("species")).limit(1).select("species")


def lineage_of_most_frequent(occ: DataFrame) -> DataFrame:
    """One-row frame: the most frequent lineage of the most frequent species."""
    top = most_frequent_species(occ)
    lin = occ.join(top, "species", "left_semi").groupBy(*RANKS).agg(F.count(F.lit(1)).alias("records"))
    return lin.orderBy(F.desc("records"), *[F.asc(c) for c in RANKS]).limit(1).select(*RANKS)
