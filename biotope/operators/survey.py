"""Cross-validated models of many species at once, with raster bins as covariates.

Bins are the only covariates, so cells with the same bins have the same score for
every species. Cells are therefore grouped by their bins at once, and models, scores,
deciles and recall are worked out on the sizes of these groups. All tables are keyed
by species and fold, so one plan serves any number of species.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotope.operators.niche import with_statistics
from biotope.operators.ranking import seeded_order_key
from biotope.session import stored

MODEL = ["species", "fold"]
DECILES = 10


def cell_groups(universe: DataFrame, bins: DataFrame) -> DataFrame:
    """``cell`` and ``bins``, the sorted bins of each cell, empty where there are none."""
    present = bins.groupBy("cell").agg(F.array_sort(F.collect_set("bin_id")).alias("bins"))
    return universe.join(present, "cell", "left").select("cell", F.coalesce("bins", F.array().cast("array<bigint>")).alias("bins"))


def fold_groups(targets: DataFrame, presence: DataFrame, cells: DataFrame, k: int, seed: int) -> DataFrame:
    """Per target, cell group, test fold and stratum the number of cells, ``m``.

    Every target deals all cells into its own folds: those it occupies and all
    others apart, each in the order of the seeded key. A group to sort has as many
    rows as the grid has cells.
    """
    n_cells = cells.count()
    keyed = cells.withColumn("_key", seeded_order_key(seed, F.col("cell")))
    occupied = presence.select("species", "cell", F.lit(True).alias("_there"))
    dealt = targets.select("species", F.explode(F.sequence(F.lit(1), F.lit(n_cells)).cast("array<bigint>")).alias("cell"))
    dealt = dealt.join(keyed, "cell").join(occupied, ["species", "cell"], "left")
    dealt = dealt.select("species", "bins", "cell", "_key", F.coalesce("_there", F.lit(False)).alias("is_target"))
    place = F.row_number().over(Window.partitionBy("species", "is_target").orderBy("_key", "cell"))
    folds = dealt.withColumn("test_fold", (place - 1) % k + 1)
    return folds.groupBy("species", "bins", "test_fold", "is_target").agg(F.count(F.lit(1)).alias("m"))


def survey_recall(groups: DataFrame, k: int, min_cells: int) -> DataFrame:
    """``species``, ``decile``, ``tp``, ``fn`` and ``unscored``: how many held-out
    cells of each species reach the lowest score of a decile of training cells."""
    others = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda f: f != F.col("test_fold"))
    training = groups.withColumn("fold", F.explode(others))
    in_target = F.sum(F.when(F.col("is_target"), F.col("m")).otherwise(0))
    sizes = training.groupBy(*MODEL).agg(in_target.alias("ni"), F.sum("m").alias("n"))
    total = groups.groupBy("species").agg(F.sum("m").alias("n_universe"))
    counts = training.withColumn("bin", F.explode("bins")).groupBy(*MODEL, "bin").agg(F.sum("m").alias("nj"), in_target.alias("nij"))
    counts = counts.where(F.col("nj") >= min_cells).join(sizes, MODEL).join(total, "species")
    models = stored(with_statistics(counts, alpha_total="n_universe").select(*MODEL, "bin", "score"), "survey_models")
    kinds = groups.select("species", "bins").distinct().withColumn("bin", F.explode("bins"))
    scores = kinds.join(models, ["species", "bin"]).groupBy(*MODEL, "bins").agg(F.sum("score").alias("score"))
    scores = stored(scores, "survey_scores")
    bounds = _decile_bounds(training.join(scores, [*MODEL, "bins"]).groupBy(*MODEL, "score").agg(F.sum("m").alias("m")))
    tested = groups.where("is_target").withColumnRenamed("test_fold", "fold").join(scores, [*MODEL, "bins"], "left")
    tested = tested.groupBy(*MODEL, "score").agg(F.sum("m").alias("m"))
    reached = bounds.join(tested, MODEL)

    def total_where(condition):
        return F.sum(F.when(condition, F.col("m")).otherwise(0))

    score, least = F.col("score"), F.col("min_score")
    return reached.groupBy("species", "decile").agg(
        total_where(score >= least).alias("tp"), total_where(score < least).alias("fn"), total_where(score.isNull()).alias("unscored")
    )


def _decile_bounds(scores: DataFrame) -> DataFrame:
    """The lowest score of each equal-count decile, from the number ``m`` of cells with each score."""
    model = Window.partitionBy(*MODEL)
    last = F.sum("m").over(model.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = scores.withColumns({"_last": last, "_total": F.sum("m").over(model)})
    decile = F.col("decile")
    # The first deciles hold one cell more where the cells can't be split evenly.
    first = (decile - 1) * F.floor(F.col("_total") / DECILES) + F.least(decile - 1, F.col("_total") % DECILES) + 1
    spread = placed.withColumn("decile", F.explode(F.sequence(F.lit(1), F.least(F.lit(DECILES), F.col("_total").cast("int")))))
    found = spread.where((first > F.col("_last") - F.col("m")) & (first <= F.col("_last")))
    return found.select(*MODEL, "decile", F.col("score").alias("min_score"))
