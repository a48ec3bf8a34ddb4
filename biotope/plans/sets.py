"""Cell-set jobs: differences, intersections, unions and array helpers over
the presence relation of grid 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.functions.arrays import concat_cell_arrays, normalize_cells
from biotope.functions.labels import bin_label
from biotope.operators.grid import grid_polygons
from biotope.operators.presence import bin_cells, cell_sets, species_cells
from biotope.plans.inputs import Inputs, NicheInputs

GRID = 1


def background_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid cells not occupied by the target species."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID, with_bins=False)
    cells = grid_polygons(ni.specs).select("grid_id", "cell")
    return cells.join(ni.target, ["grid_id", "cell"], "left_anti").select("cell")


def shared_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per other species, the cells it shares with the target."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID, with_bins=False)
    others = ni.species.join(ni.target_name, "species", "left_anti")
    common = others.join(ni.target, ["grid_id", "cell"], "left_semi")
    return cell_sets(common, ["species"]).select("species", "cells", F.col("n").alias("nij"))


def covariate_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Covariate species (complete lineage, non-fossil records, target
    excluded) and every raster bin, keyed by (kind, item), with cell counts."""
    inp = Inputs(spark, base_dir)
    ni = NicheInputs(inp, GRID, exclude_fossils=True, with_bins=False)
    species = ni.covariates.groupBy("kind", "item").agg(F.count(F.lit(1)).alias("nj"))
    bins = bin_cells(inp.pixels, inp.bins, ni.specs).groupBy("bin_id").agg(F.count(F.lit(1)).alias("_n"))
    all_bins = inp.bins.select("bin_id").join(bins, "bin_id", "left").select(
        F.lit("bin").alias("kind"), F.col("bin_id").cast("string").alias("item"), F.coalesce("_n", F.lit(0)).cast("long").alias("nj")
    )
    return species.unionByName(all_bins)


def min_cells_filter(spark: SparkSession, base_dir: str, min_cells: int = 5) -> DataFrame:
    """Species other than the target with at least ``min_cells`` cells."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID, with_bins=False)
    counts = ni.species.join(ni.target_name, "species", "left_anti").groupBy("species").agg(
        F.count(F.lit(1)).alias("nj")
    )
    return counts.where(F.col("nj") >= min_cells)


def _genus_arrays(inp: Inputs) -> DataFrame:
    sets = cell_sets(species_cells(inp.occ, inp.specs(GRID)), ["species"])
    members = inp.catalog.where(F.col("genus") != "").select("genus", "species").distinct()
    return concat_cell_arrays(members.join(sets, "species"), ["genus"], "cells")


def array_concat_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genus, its species' cell arrays concatenated with repeats, sorted."""
    out = _genus_arrays(Inputs(spark, base_dir))
    return out.select("genus", "cells", F.size("cells").alias("total"))


def normalize_cell_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The concatenated genus arrays as sorted distinct NULL-free sets."""
    out = _genus_arrays(Inputs(spark, base_dir)).select("genus", normalize_cells(F.col("cells")).alias("cells"))
    return out.select("genus", "cells", F.size("cells").alias("n"))


def bin_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """A readable name for every raster bin."""
    bins = Inputs(spark, base_dir).bins
    return bins.select("bin_id", bin_label().alias("name"))
