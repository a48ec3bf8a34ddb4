"""The presence relation ``(grid_id, kind, item, cell)``.

Every analysis compares sets of cells. Instead of one array per variable the
library keeps one narrow distinct relation: ``kind`` is ``species`` (item is
the species text) or ``bin`` (item is the raster bin id as text). Set
intersection is then an equi-join, difference an anti-join and cardinality a
count; its size is bounded by items times cells, whatever the record count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.operators.grid import GridSpec, points_to_cells
from biotope.operators.records import georeferenced

SPECIES = "species"
BIN = "bin"


def species_cells(occ: DataFrame, grids: DataFrame | Sequence[GridSpec], grid: int | Sequence[int] | None = None) -> DataFrame:
    """Distinct (grid_id, species, cell) of georeferenced occurrences.

    Points are projected to only the columns needed before the explode, and
    the distinct is a partial-then-final aggregate, so the hot species is
    collapsed to at most one row per cell on each task before the shuffle.
    """
    pts = georeferenced(occ).select("species", "lon", "lat")
    return points_to_cells(pts, grids, grid).select("grid_id", "species", "cell").distinct()


def bin_cells(
    pixels: DataFrame,
    bins: DataFrame,
    grids: DataFrame | Sequence[GridSpec],
    grid: int | Sequence[int] | None = None,
) -> DataFrame:
    """Distinct (grid_id, bin_id, cell): cells holding at least one pixel of
    the bin's layer and category; no-data pixels are ignored."""
    px = pixels.where(F.col("category").isNotNull()).select("layer", "x", "y", "category")
    cells = points_to_cells(px, grids, grid, x="x", y="y").select("grid_id", "layer", "category", "cell").distinct()
    keyed = bins.select("bin_id", "layer", "category")
    return cells.join(keyed, ["layer", "category"]).select("grid_id", "bin_id", "cell").distinct()


def as_presence(species: DataFrame | None = None, bins: DataFrame | None = None) -> DataFrame:
    """Union species and bin cell rows into the keyed presence relation."""
    parts = []
    if species is not None:
        parts.append(species.select("grid_id", F.lit(SPECIES).alias("kind"), F.col("species").alias("item"), "cell"))
    if bins is not None:
        parts.append(bins.select("grid_id", F.lit(BIN).alias("kind"), F.col("bin_id").cast("string").alias("item"), "cell"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_presence(
    occ: DataFrame,
    pixels: DataFrame,
    bins: DataFrame,
    grids: DataFrame | Sequence[GridSpec],
    grid: int | Sequence[int] | None = None,
) -> DataFrame:
    """Species and bin presence on one or several grids."""
    return as_presence(species_cells(occ, grids, grid), bin_cells(pixels, bins, grids, grid))


def items_in_cells(presence: DataFrame, cells: DataFrame) -> DataFrame:
    """Presence rows whose cell is in ``cells`` (grid_id, cell): every
    species and bin present there, found by a semi-join."""
    return presence.join(cells.select("grid_id", "cell").distinct(), ["grid_id", "cell"], "left_semi")


def cell_sets(presence: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the ascending distinct cell array and its size."""
    return presence.groupBy(*keys).agg(F.array_sort(F.collect_set("cell")).alias("cells")).withColumn(
        "n", F.size("cells")
    )


def write_presence(presence: DataFrame, path: str) -> None:
    """Store presence once for all analyses, partitioned by grid so a query
    on one resolution reads only its folder, clustered by item within it."""
    (
        presence.repartition("grid_id", "kind", "item")
        .sortWithinPartitions("kind", "item", "cell")
        .write.mode("overwrite")
        .partitionBy("grid_id")
        .parquet(path)
    )
