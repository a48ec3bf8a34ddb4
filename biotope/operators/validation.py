"""Cross-validation of niche models, every fold in one plan.

Each universe cell is tested in exactly one fold (``cell_folds``), so a fold's
removed set is "cells whose test fold is f". Counts for a fold are the
item's totals minus its cells in that fold, which avoids copying presence k
times for the counting; only scoring pairs each presence row with the k fold
models, since each fold has its own scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.operators.niche import ITEM_KEYS, min_cells_filter, with_statistics
from biotope.operators.ranking import global_rank, seeded_order_key

TRAIN = "train"
TEST = "test"


def cell_folds(
    target: DataFrame,
    universe: DataFrame,
    k: int,
    seed: int = 42,
    compat_slicing: bool = False,
) -> DataFrame:
    """(grid_id, cell, test_fold, is_target) for every universe cell.

    Target and background cells are two strata; within each, cells are
    ordered by ``md5('<seed>:<cell>')`` then cell, and position ``pos`` is
    tested in fold ``(pos - 1) mod k + 1``. ``compat_slicing`` instead cuts
    each stratum into slices of ``M div k`` starting one short, so fold 1 has
    one cell less and the last ``M mod k + 1`` cells are never tested
    (``test_fold`` NULL).

    Positions are global per stratum but numbered per bucket of the first
    three hex digits of the key (4096 buckets, monotone in the order).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tgt = target.select("grid_id", "cell").distinct().withColumn("is_target", F.lit(True))
    cells = universe.select("grid_id", "cell").distinct()
    labelled = cells.join(tgt, ["grid_id", "cell"], "left").select(
        "grid_id", "cell", F.coalesce("is_target", F.lit(False)).alias("is_target")
    )
    # target cells outside the universe still form part of the target stratum
    labelled = labelled.unionByName(tgt.join(cells, ["grid_id", "cell"], "left_anti"))
    keyed = labelled.withColumn("_key", seeded_order_key(seed, F.col("cell")))
    ranked = global_rank(
        keyed,
        [F.col("_key").asc(), F.col("cell").asc()],
        [F.substring("_key", 1, 3)],
        partition=["grid_id", "is_target"],
        name="_pos",
        with_total=True,
    )
    pos, total = F.col("_pos"), F.col("_pos_total")
    if compat_slicing:
        s = F.floor(total / k)
        fold = F.when((s > 0) & (pos < s * k), F.floor(pos / F.greatest(s, F.lit(1))) + 1)
    else:
        fold = (pos - 1) % k + 1
    return ranked.select("grid_id", "cell", fold.cast("int").alias("test_fold"), "is_target")


def fold_table(folds: DataFrame, k: int) -> DataFrame:
    """(cell, fold, split, is_target): one row per cell and fold 1..k."""
    return folds.select(
        "grid_id", "cell", "is_target", "test_fold", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold")
    ).select(
        "grid_id",
        "cell",
        "fold",
        F.when(F.col("fold") == F.col("test_fold"), F.lit(TEST)).otherwise(F.lit(TRAIN)).alias("split"),
        "is_target",
    )


def fold_counts(
    target: DataFrame,
    covariates: DataFrame,
    folds: DataFrame,
    universe: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """(grid_id, fold, kind, item, ni, nj, nij, n, n_universe) with each fold's removed
    cells (its test cells, plus ``excluded`` cells) taken out of every count.

    ``removed(f)`` is tagged per cell once; an item's fold counts are its
    totals minus its removed cells, so the work is one pass over presence
    plus a k-row expansion of the per-item totals.
    """
    fk = ["grid_id", "fold"]
    tf = folds.select("grid_id", "cell", F.col("test_fold").alias("_tf"))
    if excluded is not None:
        ex = excluded.select("grid_id", "cell").distinct().withColumn("_ex", F.lit(True))
        tf = tf.join(ex, ["grid_id", "cell"], "full").select(
            "grid_id", "cell", "_tf", F.coalesce("_ex", F.lit(False)).alias("_ex")
        )
    else:
        tf = tf.withColumn("_ex", F.lit(False))
    tflag = target.select("grid_id", "cell").distinct().withColumn("_t", F.lit(True))
    tagged = (
        covariates.select("grid_id", *ITEM_KEYS, "cell")
        .join(tflag, ["grid_id", "cell"], "left")
        .join(tf, ["grid_id", "cell"], "left")
    )
    is_t = F.col("_t").isNotNull()
    ex = F.coalesce(F.col("_ex"), F.lit(False))
    folds_arr = F.sequence(F.lit(1), F.lit(k))
    # each presence row counts as removed in its test fold, or in all folds if excluded
    per_item = tagged.groupBy("grid_id", *ITEM_KEYS).agg(
        F.count(F.lit(1)).alias("_nj"),
        F.count_if(is_t).alias("_nij"),
        F.count_if(ex).alias("_nj_ex"),
        F.count_if(ex & is_t).alias("_nij_ex"),
    )
    per_fold = (
        tagged.where(F.col("_tf").isNotNull() & ~ex)
        .groupBy("grid_id", *ITEM_KEYS, F.col("_tf").alias("fold"))
        .agg(F.count(F.lit(1)).alias("_nj_f"), F.count_if(is_t).alias("_nij_f"))
    )
    expanded = per_item.withColumn("fold", F.explode(folds_arr)).join(per_fold, ["grid_id", *ITEM_KEYS, "fold"], "left")
    counts = expanded.select(
        "grid_id",
        "fold",
        *ITEM_KEYS,
        (F.col("_nj") - F.col("_nj_ex") - F.coalesce("_nj_f", F.lit(0))).alias("nj"),
        (F.col("_nij") - F.col("_nij_ex") - F.coalesce("_nij_f", F.lit(0))).alias("nij"),
    )
    # target and universe sizes per fold, from the cell-level tags
    cells = universe.select("grid_id", "cell").distinct().join(tf, ["grid_id", "cell"], "left").join(
        tflag, ["grid_id", "cell"], "left"
    )
    sizes = cells.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("_N"),
        F.count_if(F.col("_t").isNotNull()).alias("_ni"),
        F.count_if(F.coalesce(F.col("_ex"), F.lit(False))).alias("_n_ex"),
        F.count_if(F.coalesce(F.col("_ex"), F.lit(False)) & F.col("_t").isNotNull()).alias("_ni_ex"),
    )
    fold_sizes = (
        cells.where(F.col("_tf").isNotNull() & ~F.coalesce(F.col("_ex"), F.lit(False)))
        .groupBy("grid_id", F.col("_tf").alias("fold"))
        .agg(F.count(F.lit(1)).alias("_nf"), F.count_if(F.col("_t").isNotNull()).alias("_nif"))
    )
    scope = (
        sizes.withColumn("fold", F.explode(folds_arr))
        .join(fold_sizes, fk, "left")
        .select(
            *fk,
            (F.col("_ni") - F.col("_ni_ex") - F.coalesce("_nif", F.lit(0))).alias("ni"),
            (F.col("_N") - F.col("_n_ex") - F.coalesce("_nf", F.lit(0))).alias("n"),
            F.col("_N").alias("n_universe"),
        )
    )
    return counts.join(scope, fk).select(*fk, *ITEM_KEYS, "ni", "nj", "nij", "n", "n_universe")


def fold_models(counts: DataFrame, min_cells: int) -> DataFrame:
    """Per fold: kept covariates with epsilon and score, ``a = 1/n_universe``."""
    return with_statistics(min_cells_filter(counts, min_cells), alpha_total="n_universe")


def fold_cell_scores(covariates: DataFrame, models: DataFrame, folds: DataFrame) -> DataFrame:
    """(grid_id, fold, cell, split, ni, covariates, score).

    Training rows: cells not removed in the fold with a covariate present,
    scored by that fold's model. Test rows: every test cell of the fold,
    scored by the same model, each covariate once, NULL when none is present;
    their ni is 0.
    """
    tf = folds.select("grid_id", "cell", F.col("test_fold").alias("_tf"), "is_target")
    m = models.select("grid_id", "fold", *ITEM_KEYS, "score", "ni")
    pres = covariates.select("grid_id", *ITEM_KEYS, "cell").distinct().join(tf, ["grid_id", "cell"], "left")
    scored = pres.join(m, ["grid_id", *ITEM_KEYS])
    split = F.when(F.col("_tf") == F.col("fold"), F.lit(TEST)).otherwise(F.lit(TRAIN))
    sums = scored.groupBy("grid_id", "fold", "cell", split.alias("split")).agg(
        F.count(F.lit(1)).alias("covariates"), F.sum("score").cast("decimal(18,2)").alias("score")
    )
    fold_ni = models.select("grid_id", "fold", "ni").distinct()
    tests = tf.where(F.col("_tf").isNotNull()).select("grid_id", F.col("_tf").alias("fold"), "cell", F.lit(TEST).alias("split"))
    test_rows = tests.join(sums.where(F.col("split") == TEST), ["grid_id", "fold", "cell", "split"], "left").select(
        "grid_id", "fold", "cell", "split", F.lit(0).cast("long").alias("ni"),
        F.coalesce("covariates", F.lit(0)).cast("long").alias("covariates"), "score",
    )
    train_rows = sums.where(F.col("split") == TRAIN).join(fold_ni, ["grid_id", "fold"]).select(
        "grid_id", "fold", "cell", "split", F.col("ni").cast("long"), F.col("covariates").cast("long"), "score"
    )
    return train_rows.unionByName(test_rows)
