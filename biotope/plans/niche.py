"""Niche jobs: associations of covariates with a target species and the
per-cell suitability maps built from them.

Standard model: grid 1, target the species with most deduplicated records,
covariates the other complete-lineage species and every raster bin, universe
all grid cells, ``a = 1/N``, covariates kept with at least 5 cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biotope.functions.stats import logistic
from biotope.operators.filters import fossil_filter, year_range_filter
from biotope.operators.grid import points_to_cells
from biotope.operators.histogram import equal_width_histogram
from biotope.operators.niche import (
    ITEM_KEYS,
    cell_scores,
    cooccurrence_counts,
    min_cells_filter,
    prior,
    with_statistics,
)
from biotope.operators.presence import as_presence, bin_cells, species_cells
from biotope.operators.ranking import global_rank, tile_of
from biotope.operators.spatial import region_cells
from biotope.operators.taxonomy import complete_lineages, prefix_filter
from biotope.plans.inputs import Inputs, NicheInputs, reuse
from biotope.plans.spatial import store_presence

MIN_CELLS = 5
GRID = 1


def model_counts(ni: NicheInputs, min_cells: int | None = MIN_CELLS) -> DataFrame:
    counts = cooccurrence_counts(ni.target, ni.covariates, ni.universe)
    return min_cells_filter(counts, min_cells) if min_cells else counts


def model(ni: NicheInputs) -> DataFrame:
    """(grid_id, kind, item, ni, nj, nij, n, epsilon, score) of kept covariates."""
    return with_statistics(model_counts(ni))


def model_cell_scores(ni: NicheInputs, m: DataFrame | None = None) -> DataFrame:
    m = model(ni) if m is None else m
    scores = cell_scores(ni.covariates, m)
    ni_df = m.select("grid_id", "ni", "n").distinct()
    return scores.join(ni_df, "grid_id")


def niche_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each covariate co-occurs with the target: epsilon, score."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID)
    return model(ni).select(*ITEM_KEYS, "ni", "nj", "nij", "n", "epsilon", "score")


def region_cells_of(inp: Inputs, region: int, grid: int = GRID) -> DataFrame:
    """``grid_id`` and ``cell`` of the cells that meet a region."""
    cells = region_cells(inp.specs(grid), None, inp.areas, inp.regions.where(F.col("region_id") == region))
    return reuse(cells.select("grid_id", "cell"))


def region_niche_associations(spark: SparkSession, base_dir: str, region: int = 3) -> DataFrame:
    """The associations within one region: its cells are the universe."""
    inp = Inputs(spark, base_dir)
    ni = NicheInputs(inp, GRID)
    ni.limit_to(region_cells_of(inp, region))
    return model(ni).select(*ITEM_KEYS, "ni", "nj", "nij", "n", "epsilon", "score")


def presence_from_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The associations, with every cell read from the stored presence table.

    The table has one folder per grid, so only that of the analysed grid is read.
    """
    inp = Inputs(spark, base_dir)
    ni = NicheInputs(inp, GRID, presence=store_presence(inp))
    return model(ni).select(*ITEM_KEYS, "ni", "nj", "nij", "n", "epsilon", "score")


@dataclass(frozen=True)
class NicheRequest:
    """What a user asks of a niche analysis."""

    #: Place of the target species by its number of records, from 1.
    target_place: int = 2
    #: Prefixes that the covariate species' ranks must begin with, in any case.
    taxa: Mapping[str, Sequence[str]] = field(default_factory=lambda: {"kingdom": ["fungi"]})
    layers: Sequence[str] = ("bio01", "bio12")
    years: tuple[int, int] = (1950, 2020)
    region: int = 3
    #: Cells whose id is divisible by this are taken from the target.
    excluded_divisor: int = 101
    grid: int = GRID


def custom_niche_map(spark: SparkSession, base_dir: str, request: NicheRequest = NicheRequest()) -> DataFrame:
    """A probability map for a chosen target, covariates, period and region.

    Only dated records that aren't fossils give cells. Excluded cells don't count
    for the target or the size of the universe, but are scored like all others.
    Where the target has no cell or all of them, the prior, and with it score and
    probability, is NULL.
    """
    inp = Inputs(spark, base_dir)
    occ = inp.store_occurrences()
    counts = occ.where("species <> ''").groupBy("species").agg(F.count(F.lit(1)).alias("records"))
    first = counts.orderBy(F.desc("records"), F.asc("species"))
    target_name = reuse(first.offset(request.target_place - 1).limit(1).select("species"))
    used = year_range_filter(fossil_filter(occ, include_fossils=False), *request.years)
    within = region_cells_of(inp, request.region, request.grid)
    present = reuse(species_cells(used, inp.specs(request.grid)).join(within, ["grid_id", "cell"], "left_semi"))
    usable = complete_lineages(inp.catalog).where(prefix_filter(request.taxa)).select("species").distinct()
    species = present.join(usable, "species", "left_semi").join(target_name, "species", "left_anti")
    bins = bin_cells(inp.pixels, inp.bins.where(F.col("layer").isin(list(request.layers))), inp.specs(request.grid))
    covariates = as_presence(species, bins.join(within, ["grid_id", "cell"], "left_semi"))
    kept = F.col("cell") % request.excluded_divisor != 0
    target = present.join(target_name, "species", "left_semi").where(kept).select("grid_id", "cell")
    sizes = within.groupBy("grid_id").agg(F.count_if(kept).alias("n"), F.count(F.lit(1)).alias("n_region"))
    counted = min_cells_filter(cooccurrence_counts(target, covariates, sizes), MIN_CELLS).join(sizes.select("grid_id", "n_region"), "grid_id")
    fitted = reuse(with_statistics(counted, alpha_total="n_region"))
    log_odds = prior(fitted.select("grid_id", "ni", "n").distinct())
    scored = cell_scores(covariates, fitted).join(log_odds, "grid_id")
    score = (F.col("score") + F.col("prior")).cast("decimal(18,2)")
    return scored.select("cell", "covariates", score.alias("score"), logistic(score).alias("probability"))


def cooccurrence_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target, covariate and shared cell counts of every kept covariate."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID)
    return model_counts(ni).select(*ITEM_KEYS, "ni", "nj", "nij", "n")


def association_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded epsilon and score of every covariate with at least one cell."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID)
    counts = model_counts(ni, min_cells=None)
    return with_statistics(counts, rounded=False).select(*ITEM_KEYS, "epsilon", "score")


def universe_size(spark: SparkSession, base_dir: str, region: int = 3) -> DataFrame:
    """Universe size under the modes 'grid', 'full' and 'species_coverage'."""
    inp = Inputs(spark, base_dir)
    ni = NicheInputs(inp, GRID)
    grid_n = ni.universe.select(F.lit("grid").alias("mode"), F.col("n").cast("long"))
    full = (
        region_cells(inp.specs(GRID), None, inp.areas, inp.regions)
        .where(F.col("region_id") == region)
        .agg(F.count_distinct("cell").alias("n"))
        .select(F.lit("full").alias("mode"), "n")
    )
    kept = model_counts(ni).select(*ITEM_KEYS)
    coverage = (
        ni.covariates.join(kept, ITEM_KEYS, "left_semi")
        .agg(F.count_distinct("cell").alias("n"))
        .select(F.lit("species_coverage").alias("mode"), "n")
    )
    return grid_n.unionByName(full).unionByName(coverage)


def cell_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cell, the sum of the rounded scores of the covariates present."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID)
    return model_cell_scores(ni).select("cell", "ni", "covariates", "score")


def _scores_with_prior(ni: NicheInputs) -> DataFrame:
    m = model(ni)
    scores = model_cell_scores(ni, m)
    pr = prior(m.select("grid_id", "ni", "n").distinct())
    return scores.join(pr, "grid_id").withColumn("score", (F.col("score") + F.col("prior")).cast("decimal(18,2)"))


def cell_scores_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell scores plus the target's prior log-odds."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID)
    return _scores_with_prior(ni).select("cell", "prior", "score")


def ranked_cells(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` best cells by score (ties by cell), with their position."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID)
    top = model_cell_scores(ni).orderBy(F.desc("score"), F.asc("cell")).limit(k)
    w = Window.orderBy(F.desc("score"), F.asc("cell"))
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "cell", "score")


def decile_of(scores: DataFrame, partition: list[str]) -> DataFrame:
    """Equal-count deciles ascending by (score, cell), 10 the best.

    Ranks are global within ``partition`` but computed per bucket
    ``(score, cell div 65536)``, monotone in the sort order.
    """
    order = [F.col("score").asc(), F.col("cell").asc()]
    buckets = [F.col("score"), F.floor(F.col("cell") / 65536)]
    ranked = global_rank(scores, order, buckets, partition=partition, name="_pos", with_total=True)
    return ranked.withColumn("decile", tile_of(F.col("_pos"), F.col("_pos_total"), 10)).drop("_pos", "_pos_total")


def score_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored cells in ten equal-count deciles, ascending, 10 the best."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID)
    return decile_of(model_cell_scores(ni), ["grid_id"]).select("cell", "decile")


def presence_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of presence per cell, 1 / (1 + exp(-(score + prior)))."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID)
    s = _scores_with_prior(ni).where(F.col("score").isNotNull())
    return s.select("cell", logistic(F.col("score")).alias("probability"))


def association_histogram(spark: SparkSession, base_dir: str, buckets: int = 20) -> DataFrame:
    """Equal-width histograms of the model's epsilon and score values."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID)
    m = model(ni)
    long_form = m.select(
        F.explode(
            F.array(
                F.struct(F.lit("epsilon").alias("measure"), F.col("epsilon").alias("value")),
                F.struct(F.lit("score").alias("measure"), F.col("score").alias("value")),
            )
        ).alias("m")
    ).select("m.measure", "m.value")
    return equal_width_histogram(long_form, "value", buckets, ["measure"], count_name="count")


def cell_score_histogram(spark: SparkSession, base_dir: str, buckets: int = 20) -> DataFrame:
    """Equal-width histogram of cell scores."""
    ni = NicheInputs(Inputs(spark, base_dir), GRID)
    s = model_cell_scores(ni).select(F.col("score").alias("value"))
    return equal_width_histogram(s, "value", buckets, [], count_name="freq")


def explain_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """For user points: their cell(s), the kept covariates present there with
    their scores, and the cell's total score."""
    inp = Inputs(spark, base_dir)
    ni = NicheInputs(inp, GRID)
    m = model(ni)
    pts = points_to_cells(inp.query_points.select("point_id", "lon", "lat"), ni.specs).select(
        "grid_id", "point_id", "cell"
    )
    present = ni.covariates.join(pts.select("grid_id", "cell").distinct(), ["grid_id", "cell"], "left_semi")
    per_item = present.join(m.select("grid_id", *ITEM_KEYS, "score"), ["grid_id", *ITEM_KEYS])
    totals = cell_scores(present, m).select("grid_id", "cell", F.col("score").alias("cell_score"))
    return (
        pts.join(per_item, ["grid_id", "cell"])
        .join(totals, ["grid_id", "cell"])
        .select("point_id", "cell", *ITEM_KEYS, "score", "cell_score")
    )
