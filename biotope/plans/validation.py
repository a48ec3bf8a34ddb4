"""Cross-validation jobs: fold tables, per-fold associations and scores,
deciles and recall, all folds in one plan with ``fold`` as a column.

Standard setting: k = 5, seed 42, grid 1, the standard niche model's target,
covariates and universe, no excluded cells.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.functions.stats import round2
from biotope.operators.grid import grid_polygons
from biotope.operators.niche import ITEM_KEYS, prior
from biotope.operators.presence import bin_cells, species_cells
from biotope.operators.spatial import region_cells
from biotope.operators.survey import cell_groups, fold_groups, survey_recall
from biotope.operators.validation import TEST, TRAIN, cell_folds, fold_cell_scores, fold_counts, fold_models, fold_table
from biotope.plans.inputs import Inputs, NicheInputs, reuse
from biotope.plans.niche import MIN_CELLS, decile_of
from biotope.plans.spatial import _taxon_group_cells
from biotope.session import stored
from biotope.sources.sinks import drop_result, has_result, run_path, write_result, write_run, write_table

K = 5
SEED = 42
GRID = 1


class CrossValidation:
    """Folds, per-fold models and per-fold cell scores of the standard model."""

    def __init__(self, spark: SparkSession, base_dir: str, k: int = K, seed: int = SEED):
        self.inp = Inputs(spark, base_dir)
        self.ni = NicheInputs(self.inp, GRID)
        self.k = k
        self.universe_cells = grid_polygons(self.ni.specs).select("grid_id", "cell")
        # folds, models and fold scores are bounded by cells x folds and each
        # is read by several branches, so they are kept once computed
        self.folds = reuse(cell_folds(self.ni.target, self.universe_cells, k, seed))
        self._scores = None

    @cached_property
    def models(self) -> DataFrame:
        """The model of each fold, fitted when it is first asked for."""
        counts = fold_counts(self.ni.target, self.ni.covariates, self.folds, self.universe_cells, self.k)
        return reuse(fold_models(counts, MIN_CELLS))

    def cell_scores(self) -> DataFrame:
        if self._scores is None:
            self._scores = reuse(fold_cell_scores(self.ni.covariates, self.models, self.folds))
        return self._scores

    def train_deciles(self) -> DataFrame:
        train = self.cell_scores().where(F.col("split") == TRAIN)
        return decile_of(train, ["grid_id", "fold"])

    def bounds(self) -> DataFrame:
        return self.train_deciles().groupBy("grid_id", "fold", "decile").agg(
            F.max("score").alias("max_score"),
            F.min("score").alias("min_score"),
            F.sum("score").cast("decimal(18,2)").alias("sum_score"),
            round2(F.avg(F.col("score").cast("double"))).alias("avg_score"),
        )

    def heldout_targets(self) -> DataFrame:
        tests = self.cell_scores().where(F.col("split") == TEST)
        targets = self.folds.where("is_target").select("grid_id", "cell")
        return tests.join(targets, ["grid_id", "cell"], "left_semi").select("grid_id", "fold", "cell", "score")

    def recall(self) -> DataFrame:
        """Per (fold, decile): held-out target cells at or above the decile's
        lower bound; each fold's held-out scores meet its ten bounds."""
        b = self.bounds().select("grid_id", "fold", "decile", "min_score")
        h = self.heldout_targets()
        pairs = b.join(h, ["grid_id", "fold"], "left")
        s, thr = F.col("score"), F.col("min_score")
        agg = pairs.groupBy("grid_id", "fold", "decile").agg(
            F.count_if(s.isNotNull() & (s >= thr)).alias("tp"),
            F.count_if(s.isNotNull() & (s < thr)).alias("fn"),
            F.count_if(F.col("cell").isNotNull() & s.isNull()).alias("unscored"),
        )
        return agg.withColumn(
            "recall", F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
        )


def species_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fold table of the standard target on grid 1, written and read back."""
    cv = CrossValidation(spark, base_dir)
    table = fold_table(cv.folds, cv.k).select("cell", "fold", "split", "is_target")
    return write_run(table, "folds_species", cluster_by=["fold", "cell"])


def taxon_group_folds(spark: SparkSession, base_dir: str, region: int = 1) -> DataFrame:
    """Fold table with a taxon group as target and region 1 as background."""
    inp = Inputs(spark, base_dir)
    target = _taxon_group_cells(inp, region)
    universe = (
        region_cells(inp.specs(GRID), None, inp.areas, inp.regions)
        .where(F.col("region_id") == region)
        .select("grid_id", "cell")
    )
    folds = cell_folds(target, universe, K, SEED)
    table = fold_table(folds, K).select("cell", "fold", "split", "is_target")
    return write_run(table, "folds_taxon_group", cluster_by=["fold", "cell"])


def training_cells(spark: SparkSession, base_dir: str, divisor: int = 101) -> DataFrame:
    """Per fold and species, cells left after removing the fold's test cells
    and the excluded cells (ids divisible by ``divisor``)."""
    cv = CrossValidation(spark, base_dir)
    species = cv.ni.species.select("grid_id", "species", "cell")
    excluded = cv.universe_cells.where(F.col("cell") % divisor == 0).withColumn("_ex", F.lit(True))
    tagged = species.join(cv.folds.select("grid_id", "cell", "test_fold"), ["grid_id", "cell"], "left").join(
        excluded, ["grid_id", "cell"], "left"
    )
    kept = tagged.where(F.col("_ex").isNull())
    total = kept.groupBy("grid_id", "species").agg(F.count(F.lit(1)).alias("_n"))
    per_fold = kept.groupBy("grid_id", "species", F.col("test_fold").alias("fold")).agg(F.count(F.lit(1)).alias("_nf"))
    folds = F.sequence(F.lit(1), F.lit(cv.k))
    out = total.withColumn("fold", F.explode(folds)).join(per_fold, ["grid_id", "species", "fold"], "left")
    out = out.select("fold", "species", (F.col("_n") - F.coalesce("_nf", F.lit(0))).alias("n"))
    return out.where(F.col("n") > 0)


def cv_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Associations recomputed in each fold without its held-out cells."""
    cv = CrossValidation(spark, base_dir)
    return cv.models.select("fold", *ITEM_KEYS, "ni", "nj", "nij", "n", "epsilon", "score")


def cv_associations_excluded(spark: SparkSession, base_dir: str, divisor: int = 101) -> DataFrame:
    """The associations of each fold without the cells that the user excludes,
    here those whose id is divisible by ``divisor``. They leave no other trace:
    all other cells stay in their fold."""
    cv = CrossValidation(spark, base_dir)
    excluded = cv.universe_cells.where(F.col("cell") % divisor == 0)
    counts = fold_counts(cv.ni.target, cv.ni.covariates, cv.folds, cv.universe_cells, cv.k, excluded)
    return fold_models(counts, MIN_CELLS).select("fold", *ITEM_KEYS, "ni", "nj", "nij", "n", "epsilon", "score")


def drop_result_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store two fold tables as result tables, drop the first by name, and tell
    which of them is still there, with how many rows."""
    tables = {"species_folds": species_folds(spark, base_dir), "taxon_group_folds": taxon_group_folds(spark, base_dir)}
    for name, folds in tables.items():
        write_result(folds, name)
    drop_result(spark, "species_folds")
    rows = [(name, has_result(spark, name), spark.table(name).count() if has_result(spark, name) else None) for name in tables]
    return spark.createDataFrame(rows, "table_name string, present boolean, rows long")


def cv_mean_cell_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean training score of each cell over the folds where it has one."""
    cv = CrossValidation(spark, base_dir)
    train = cv.cell_scores().where(F.col("split") == TRAIN)
    return train.groupBy("cell").agg(
        F.count(F.lit(1)).cast("int").alias("folds"), F.avg(F.col("score").cast("double")).alias("mean_score")
    )


def cv_heldout_cell_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training cell scores and held-out cells scored by their fold's model."""
    cv = CrossValidation(spark, base_dir)
    return cv.cell_scores().select("fold", "cell", "split", "ni", "score")


def heldout_target_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of held-out target cells; NULL marks an unscored cell."""
    return CrossValidation(spark, base_dir).heldout_targets().select("fold", "cell", "score")


def decile_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fold and decile of training scores: max, min, sum and mean."""
    b = CrossValidation(spark, base_dir).bounds()
    return b.select("fold", "decile", "max_score", "min_score", "sum_score", "avg_score")


def decile_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cells of each fold and decile, ascending, to draw the report on a map."""
    cells = CrossValidation(spark, base_dir).train_deciles().groupBy("fold", "decile").agg(F.array_sort(F.collect_list("cell")).alias("cells"))
    return cells.select("fold", "decile", "cells", F.size("cells").alias("n"))


def decile_report_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decile report with each fold's prior log-odds added to every score.

    The prior moves all scores of a fold alike, so deciles and recall stay as they
    are. A fold whose target has no cell or all of them has no prior and no row.
    """
    cv = CrossValidation(spark, base_dir)
    priors = prior(cv.models.select("grid_id", "fold", "ni", "n").distinct(), ["grid_id", "fold"]).where("prior is not null")
    sizes = cv.train_deciles().groupBy("grid_id", "fold", "decile").agg(F.count(F.lit(1)).alias("_n"))
    report = cv.bounds().join(cv.recall(), ["grid_id", "fold", "decile"]).join(priors, ["grid_id", "fold"]).join(sizes, ["grid_id", "fold", "decile"])

    def moved(c: str, by=F.col("prior")):
        return (F.col(c) + by).cast("decimal(18,2)").alias(c)

    mean = round2((F.col("sum_score") + F.col("prior") * F.col("_n")).cast("double") / F.col("_n")).alias("avg_score")
    return report.select(
        "fold", "decile", "prior", moved("max_score"), moved("min_score"), moved("sum_score", F.col("prior") * F.col("_n")), mean, "tp", "fn", "unscored", "recall"
    )


def decile_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fold and decile, the covariates present and in how many cells."""
    cv = CrossValidation(spark, base_dir)
    deciles = cv.train_deciles().select("grid_id", "fold", "cell", "decile")
    pres = cv.ni.covariates.select("grid_id", *ITEM_KEYS, "cell")
    m = cv.models.select("grid_id", "fold", *ITEM_KEYS, "nj", "epsilon", "score")
    joined = deciles.join(pres, ["grid_id", "cell"]).join(m, ["grid_id", "fold", *ITEM_KEYS])
    return joined.groupBy("fold", "decile", *ITEM_KEYS, "nj", "epsilon", "score").agg(
        F.count(F.lit(1)).alias("cells")
    ).select("fold", "decile", *ITEM_KEYS, "cells", "nj", "epsilon", "score")


def decile_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recall of held-out target cells at each decile's lower bound."""
    return CrossValidation(spark, base_dir).recall().select("fold", "decile", "tp", "fn", "unscored", "recall")


def decile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole cross-validated decile report in one job: the fold table is
    written first, the report is computed from it and stored, and the fold
    table this job wrote is removed at the end."""
    cv = CrossValidation(spark, base_dir)
    fold_path = run_path(spark, "folds_decile_report")
    cv.folds = write_table(cv.folds, "folds_decile_report", path=fold_path)
    report = cv.bounds().join(cv.recall(), ["grid_id", "fold", "decile"]).select(
        "fold", "decile", "max_score", "min_score", "sum_score", "avg_score", "tp", "fn", "unscored", "recall"
    )
    result = write_run(report, "decile_report")
    _drop_folder(spark, fold_path)
    return result


def _drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a table folder this job wrote, through the Hadoop file system
    so it works on any shared storage."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def species_model_survey(spark: SparkSession, base_dir: str, grid: int = 2, min_cells: int = 20) -> DataFrame:
    """Whose distribution can a climate and land-cover model predict? Recall per
    decile for every species with at least ``min_cells`` cells, summed over folds."""
    inp = Inputs(spark, base_dir)
    specs = inp.specs(grid)
    presence = reuse(species_cells(inp.occ.where("species <> ''"), specs))
    targets = presence.groupBy("species").agg(F.count(F.lit(1)).alias("cells")).where(F.col("cells") >= min_cells)
    cells = stored(cell_groups(grid_polygons(specs).select("cell"), bin_cells(inp.pixels, inp.bins, specs)), "cell_groups")
    groups = stored(fold_groups(targets, presence, cells, K, SEED), "fold_groups")
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    return survey_recall(groups, K, MIN_CELLS).join(targets, "species").select("species", "decile", "cells", "tp", "fn", "unscored", recall.alias("recall"))
