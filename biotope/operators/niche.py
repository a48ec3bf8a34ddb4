"""Co-occurrence counts, association statistics and cell scores.

``target`` is a frame of ``(grid_id, cell)`` occupied by the modelled taxon,
``covariates`` a presence frame ``(grid_id, kind, item, cell)`` of predictors
and ``universe`` a frame ``(grid_id, n)``. Statistics are keyed by grid, and
by fold in cross-validation, so scalars such as ``ni`` and ``n`` travel as
small keyed frames joined by equality (broadcast by the planner), never as
driver-side values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.functions.stats import epsilon, log_odds_prior, round2, score

ITEM_KEYS = ["kind", "item"]


def target_size(target: DataFrame, keys: Sequence[str] = ("grid_id",)) -> DataFrame:
    """(keys..., ni): number of distinct target cells."""
    return target.groupBy(*keys).agg(F.count_distinct("cell").alias("ni"))


def cooccurrence_counts(
    target: DataFrame,
    covariates: DataFrame,
    universe: DataFrame,
    keys: Sequence[str] = ("grid_id",),
) -> DataFrame:
    """(keys..., kind, item, ni, nj, nij, n) for every covariate.

    Each covariate cell is flagged by a left join with the target's cells
    (bounded by the grid size, so the planner broadcasts it when small) and
    one partial-then-final aggregate counts ``nj`` and ``nij``; covariates
    sharing no cell keep ``nij = 0``.
    """
    keys = list(keys)
    flag = target.select(*keys, "cell").distinct().withColumn("_t", F.lit(True))
    counted = (
        covariates.join(flag, keys + ["cell"], "left")
        .groupBy(*keys, *ITEM_KEYS)
        .agg(F.count(F.lit(1)).alias("nj"), F.count_if(F.col("_t").isNotNull()).alias("nij"))
    )
    ni = target_size(target, keys)
    return (
        counted.join(universe, keys)
        .join(ni, keys, "left")
        .select(*keys, *ITEM_KEYS, F.coalesce("ni", F.lit(0)).cast("long").alias("ni"), "nj", "nij", F.col("n").cast("long").alias("n"))
    )


def with_statistics(
    counts: DataFrame,
    alpha_total: str = "n",
    rounded: bool = True,
    alpha: float | None = None,
) -> DataFrame:
    """Add epsilon and score. Smoothing is ``alpha`` when given, else
    ``1 / counts[alpha_total]`` (the universe size before any hold-out)."""
    a = F.lit(alpha) if alpha is not None else F.try_divide(F.lit(1.0), F.col(alpha_total).cast("double"))
    e = epsilon("nj", "nij", "ni", "n", a)
    s = score("nj", "nij", "ni", "n", a)
    if rounded:
        e, s = round2(e), round2(s)
    return counts.withColumns({"epsilon": e, "score": s})


def min_cells_filter(counts: DataFrame, min_cells: int) -> DataFrame:
    """Keep covariates with at least ``min_cells`` cells (exactly the minimum
    is kept)."""
    return counts.where(F.col("nj") >= min_cells)


def cell_scores(
    covariates: DataFrame,
    model: DataFrame,
    keys: Sequence[str] = ("grid_id",),
) -> DataFrame:
    """(keys..., cell, covariates, score): per cell, the sum of the rounded
    scores of the model's covariates present there, each once.

    The model has one row per covariate, far fewer than presence rows, so the
    planner broadcasts it; the sum stays an exact decimal.
    """
    keys = list(keys)
    m = model.select(*keys, *ITEM_KEYS, "score")
    joined = covariates.select(*keys, *ITEM_KEYS, "cell").distinct().join(m, keys + ITEM_KEYS)
    return joined.groupBy(*keys, "cell").agg(
        F.count(F.lit(1)).alias("covariates"),
        F.sum("score").cast("decimal(18,2)").alias("score"),
    )


def prior(counts_scope: DataFrame, keys: Sequence[str] = ("grid_id",)) -> DataFrame:
    """(keys..., prior): the target's log-odds ln(ni / (n - ni)), rounded."""
    keys = list(keys)
    return counts_scope.select(*keys, log_odds_prior(F.col("ni"), F.col("n")).alias("prior"))
