"""Co-occurrence networks between taxa.

Nodes are items with a cell set (species, or taxa merged at a rank); an edge
is an ordered pair of nodes sharing at least one cell, weighted by the same
epsilon and score as the niche model with the source as target.

Shared-cell counts come from a self-join of the distinct node presence on
``(grid_id, cell)`` restricted to ``source < target``, so each unordered pair
is produced once per shared cell and then mirrored; a cell's group is bounded
by the number of nodes, and adaptive execution splits oversized cell groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.functions.stats import epsilon, round2, score


def node_sizes(presence: DataFrame) -> DataFrame:
    """(grid_id, node, cells) for a presence frame (grid_id, node, cell)."""
    return presence.groupBy("grid_id", "node").agg(F.count(F.lit(1)).alias("cells"))


def network_edges(
    presence: DataFrame,
    universe: DataFrame,
    min_cells: int,
    threshold: float,
) -> DataFrame:
    """(grid_id, source, target, nij, ni, nj, n, epsilon, score) for ordered
    pairs of nodes with at least ``min_cells`` cells that share a cell and
    whose ``abs(epsilon) >= threshold``; ``a = 1/n``."""
    pres = presence.select("grid_id", "node", "cell").distinct()
    sizes = node_sizes(pres).where(F.col("cells") >= min_cells)
    nodes = pres.join(sizes.select("grid_id", "node"), ["grid_id", "node"], "left_semi")
    left = nodes.select("grid_id", "cell", F.col("node").alias("a"))
    right = nodes.select("grid_id", "cell", F.col("node").alias("b"))
    shared = (
        left.join(right, ["grid_id", "cell"])
        .where(F.col("a") < F.col("b"))
        .groupBy("grid_id", "a", "b")
        .agg(F.count(F.lit(1)).alias("nij"))
    )
    both = shared.select("grid_id", F.col("a").alias("source"), F.col("b").alias("target"), "nij").unionByName(
        shared.select("grid_id", F.col("b").alias("source"), F.col("a").alias("target"), "nij")
    )
    src = sizes.select("grid_id", F.col("node").alias("source"), F.col("cells").alias("ni"))
    tgt = sizes.select("grid_id", F.col("node").alias("target"), F.col("cells").alias("nj"))
    counts = both.join(src, ["grid_id", "source"]).join(tgt, ["grid_id", "target"]).join(universe, "grid_id")
    a = F.lit(1.0) / F.col("n").cast("double")
    stats = counts.withColumns(
        {
            "_e": epsilon("nj", "nij", "ni", "n", a),
            "_s": score("nj", "nij", "ni", "n", a),
        }
    )
    out = stats.withColumns({"epsilon": round2(F.col("_e")), "score": round2(F.col("_s"))})
    return out.where(F.abs(F.col("epsilon")) >= threshold).select(
        "grid_id", "source", "target", "nij", "ni", "nj", "n", "epsilon", "score"
    )
