"""Network and grouped-association jobs on grid 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.operators.network import network_edges
from biotope.operators.niche import cooccurrence_counts, min_cells_filter, with_statistics
from biotope.operators.records import RANKS, lineage_of_most_frequent
from biotope.operators.taxonomy import complete_lineages
from biotope.plans.inputs import Inputs, NicheInputs

GRID = 1
MIN_NODE_CELLS = 20
THRESHOLD = 2.0


def _complete_species_nodes(inp: Inputs, ni: NicheInputs) -> DataFrame:
    usable = complete_lineages(inp.catalog).select("species").distinct()
    return ni.species.join(usable, "species", "left_semi").select("grid_id", F.col("species").alias("node"), "cell")


def network_edges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges among complete-lineage species with at least 20 cells whose
    association reaches |epsilon| >= 2."""
    inp = Inputs(spark, base_dir)
    ni = NicheInputs(inp, GRID, with_bins=False)
    edges = network_edges(_complete_species_nodes(inp, ni), ni.universe, MIN_NODE_CELLS, THRESHOLD)
    return edges.select("source", "target", "nij", "ni", "nj", "epsilon", "score")


def network_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes of the species network with class, cell count and lineage."""
    inp = Inputs(spark, base_dir)
    ni = NicheInputs(inp, GRID, with_bins=False)
    nodes = _complete_species_nodes(inp, ni)
    edges = network_edges(nodes, ni.universe, MIN_NODE_CELLS, THRESHOLD)
    ids = edges.select(F.col("source").alias("species")).unionByName(edges.select(F.col("target").alias("species"))).distinct()
    cells = nodes.groupBy(F.col("node").alias("species")).agg(F.count(F.lit(1)).alias("cells"))
    lineages = complete_lineages(inp.catalog)
    best = lineages.groupBy("species").agg(
        F.min(F.struct((-F.col("records")).alias("r"), *[F.col(c) for c in RANKS[:6]])).alias("l")
    )
    lineage = F.to_json(F.struct(*[F.col("l")[c].alias(c) for c in RANKS[:6]]))
    return (
        ids.join(best, "species")
        .join(cells, "species")
        .select("species", F.col("l.class_name").alias("group_name"), "cells", lineage.alias("lineage"))
    )


def grouped_network(spark: SparkSession, base_dir: str, rank: str = "order_name") -> DataFrame:
    """Edges among taxa of one rank (complete lineages), each the union of
    its species' cells."""
    inp = Inputs(spark, base_dir)
    ni = NicheInputs(inp, GRID, with_bins=False)
    links = complete_lineages(inp.catalog).where(F.col(rank) != "").select(rank, "species").distinct()
    nodes = ni.species.join(links, "species").select("grid_id", F.col(rank).alias("node"), "cell").distinct()
    edges = network_edges(nodes, ni.universe, MIN_NODE_CELLS, THRESHOLD)
    return edges.select("source", "target", "nij", "epsilon", "score")


def grouped_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target: every species of the most frequent species' family; covariates:
    genera (six-rank key) of complete lineages outside that family."""
    inp = Inputs(spark, base_dir)
    ni = NicheInputs(inp, GRID, with_bins=False)
    family = lineage_of_most_frequent(inp.occ).select("family")
    in_family = inp.catalog.join(family, "family", "left_semi").select("species").distinct()
    target = ni.species.join(in_family, "species", "left_semi").select("grid_id", "cell").distinct()
    genus_keys = RANKS[:6]
    outside = complete_lineages(inp.catalog).join(family, "family", "left_anti").select(*genus_keys, "species").distinct()
    genus_cells = (
        ni.species.join(outside, "species")
        .select("grid_id", *genus_keys, "cell")
        .distinct()
        .withColumns({"kind": F.lit("genus"), "item": F.to_json(F.struct(*genus_keys))})
    )
    counts = min_cells_filter(cooccurrence_counts(target, genus_cells.select("grid_id", "kind", "item", "cell"), ni.universe), 5)
    model = with_statistics(counts)
    keys = genus_cells.select("item", "family", "genus").distinct()
    return model.join(keys, "item").select("family", "genus", "ni", "nj", "nij", "epsilon", "score")
