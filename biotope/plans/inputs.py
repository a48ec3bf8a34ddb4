"""Reading the project's tables and the derived frames shared by the jobs."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.operators.grid import GridSpec, read_specs, universe_cells
from biotope.operators.presence import BIN, SPECIES, as_presence, bin_cells, species_cells
from biotope.operators.records import RANKS, most_frequent_species, occurrences
from biotope.operators.taxonomy import complete_lineages, species_catalog
from biotope.session import checkpoint_dir, scratch_path


# Columns of a record that say what was found, where and when.
CORE_COLUMNS = ["record_id", *RANKS, "lon", "lat", "event_date", "fossil"]


class Inputs:
    """Lazy access to the tables of one dataset folder.

    Each property is a lazy DataFrame; nothing runs until a job's action.
    Parquet scans get filters and column pruning from the plans built on top.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._stored = False

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.base_dir, f"{name}.parquet"))

    @property
    def records(self) -> DataFrame:
        return self.table("specimen_records")

    @property
    def grids(self) -> DataFrame:
        return self.table("grids")

    @property
    def pixels(self) -> DataFrame:
        return self.table("raster_pixels")

    @property
    def bins(self) -> DataFrame:
        return self.table("raster_bins")

    @property
    def areas(self) -> DataFrame:
        return self.table("areas")

    @property
    def regions(self) -> DataFrame:
        return self.table("regions")

    @property
    def query_points(self) -> DataFrame:
        return self.table("query_points")

    @property
    def csv_lines(self) -> DataFrame:
        return self.table("csv_lines")

    @property
    def csv_columns(self) -> DataFrame:
        return self.table("csv_columns")

    @cached_property
    def all_specs(self) -> list[GridSpec]:
        """The whole grid catalogue as parameters, read once."""
        return read_specs(self.grids)

    def specs(self, grid: int | list[int] | None = None) -> list[GridSpec]:
        """The chosen grids of the catalogue (default: all) as parameters."""
        if grid is None:
            return self.all_specs
        ids = [grid] if isinstance(grid, int) else list(grid)
        chosen = read_specs(self.grids, ids)
        if len(chosen) != len(set(ids)):
            raise ValueError(f"grid {grid} is not in the catalogue")
        return chosen

    @cached_property
    def occ(self) -> DataFrame:
        """Deduplicated, blanked occurrences with the columns most jobs use."""
        return self.occurrences(*CORE_COLUMNS)

    def occurrences(self, *columns: str) -> DataFrame:
        """Deduplicated, blanked occurrences with just these columns."""
        return occurrences(self.records, columns)

    def store_occurrences(self) -> DataFrame:
        """Write the deduplicated occurrences once as a Parquet table in the
        shared checkpoint folder and read them from there from now on.

        Jobs whose plans branch several times over the occurrences (target,
        presence, catalogue) then deduplicate once, and each branch still
        reads only the columns it needs.
        """
        if not self._stored:
            path = scratch_path(self.spark, "occurrences")
            self.occ.write.mode("overwrite").parquet(path)
            self.__dict__["occ"] = self.spark.read.parquet(path)
            self.__dict__.pop("catalog", None)
            self._stored = True
        return self.occ

    @cached_property
    def catalog(self) -> DataFrame:
        """Lineages with record counts; one row per lineage, kept in memory
        (and spilled to disk) because most jobs read it more than once."""
        occ = self.occ if self._stored else self.occurrences(*RANKS)
        return reuse(species_catalog(occ))


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a frame that several branches of a plan read.

    Only frames bounded by the catalogue or by items times cells are kept
    (catalogue, presence, target cells, fold models and scores), never the
    records themselves. The frame is written as a reliable checkpoint in the
    shared checkpoint folder: later plans start from those files, so they stay
    small to optimise, and a lost executor does not force recomputing the
    deduplication and projection that produced them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class NicheInputs:
    """Target, covariates and universe of the standard single-target model.

    Target: the species text with most records. Covariates: other species
    with a complete lineage (only ``fossil = 'NO'`` records when
    ``exclude_fossils``) and every raster bin. Universe: all cells of the grid.
    """

    def __init__(self, inp: Inputs, grid: int = 1, exclude_fossils: bool = False, with_bins: bool = True, presence: DataFrame | None = None):
        """``presence`` takes the cells from a stored presence table instead of the records."""
        self.inp = inp
        self.grid = grid
        self.specs = inp.specs(grid)
        occ = inp.store_occurrences()
        self.target_name = reuse(most_frequent_species(occ))
        if presence is None:
            self.species = reuse(species_cells(occ, self.specs))
            self.bins = reuse(bin_cells(inp.pixels, inp.bins, self.specs)) if with_bins else None
        else:
            stored = presence.where(F.col("grid_id") == grid).withColumn("grid_id", F.col("grid_id").cast("int"))
            self.species = stored.where(F.col("kind") == SPECIES).select("grid_id", F.col("item").alias("species"), "cell")
            self.bins = stored.where(F.col("kind") == BIN).select("grid_id", F.col("item").alias("bin_id"), "cell") if with_bins else None
        self.target = self.species.join(self.target_name, "species", "left_semi").select("grid_id", "cell")
        cov_species = species_cells(occ.where(F.col("fossil") == "NO"), self.specs) if exclude_fossils else self.species
        usable = complete_lineages(inp.catalog).select("species").distinct()
        cov_species = cov_species.join(usable, "species", "left_semi").join(self.target_name, "species", "left_anti")
        self.covariates = as_presence(cov_species, self.bins)
        self.universe = universe_cells(self.specs, grid)

    def limit_to(self, cells: DataFrame) -> None:
        """Make ``cells`` (``grid_id``, ``cell``) the universe: nothing outside them counts."""
        self.target = self.target.join(cells, ["grid_id", "cell"], "left_semi")
        self.covariates = self.covariates.join(cells, ["grid_id", "cell"], "left_semi")
        self.universe = cells.groupBy("grid_id").agg(F.count_distinct("cell").alias("n"))
