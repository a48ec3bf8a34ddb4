"""The species catalogue and taxonomy browsing.

A lineage is the seven ranks with NULL as '' and exact text, so case and
spacing variants are different lineages. Ids are dense ranks in code-point
order of the lineage, computed with the distributed ranking helper.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotope.operators.ranking import global_rank
from biotope.operators.records import RANKS

# Rank catalogue: id, rank name and the column holding it.
RANK_ROWS = [
    (1, "kingdom", "kingdom"),
    (2, "phylum", "phylum"),
    (3, "class", "class_name"),
    (4, "order", "order_name"),
    (5, "family", "family"),
    (6, "genus", "genus"),
    (7, "species", "species"),
]


def binary(c: str) -> Column:
    """Text in code-point order: Spark compares UTF-8 bytes, which is the
    same order as code points."""
    return F.col(c)


def species_catalog(occ: DataFrame) -> DataFrame:
    """Distinct lineages of the occurrences with their record counts,
    blank lineages included."""
    return occ.groupBy(*RANKS).agg(F.count(F.lit(1)).alias("records"))


def species_surrogate_id(catalog: DataFrame) -> DataFrame:
    """Number lineages 1..n ascending by the seven ranks in code-point order.

    Buckets are the (kingdom, phylum, class, order) prefix, monotone in the
    lineage order, so numbering runs in parallel across prefixes.
    """
    lineages = catalog.select(*RANKS).distinct()
    order = [binary(c).asc() for c in RANKS]
    buckets = [binary(c) for c in RANKS[:4]]
    return global_rank(lineages, order, buckets, name="species_id").select("species_id", *RANKS)


def new_species_ids(known: DataFrame, lineages: DataFrame) -> DataFrame:
    """Ids for the lineages that ``known`` (``species_id`` and the ranks) lacks.

    They continue from the highest known id, in the order of
    :func:`species_surrogate_id`; known lineages keep theirs.
    """
    fresh = species_surrogate_id(lineages.join(known, RANKS, "left_anti"))
    last = known.agg(F.coalesce(F.max("species_id"), F.lit(0))).first()[0]
    return fresh.withColumn("species_id", F.col("species_id") + last)


def assign_species_id(occ: DataFrame, ids: DataFrame) -> DataFrame:
    """Attach the species id to each occurrence by a seven-column equi-join."""
    return occ.join(ids, RANKS, "left")


def complete_lineages(catalog: DataFrame) -> DataFrame:
    """Lineages whose seven ranks are all non-empty text (' ' is non-blank)."""
    cond = F.lit(True)
    for c in RANKS:
        cond = cond & (F.coalesce(F.col(c), F.lit("")) != "")
    return catalog.where(cond)


def split_species_names(species: DataFrame, col: str = "species") -> DataFrame:
    """Split a binomial on single spaces into epithet, subgenus and infra.

    If word 2 starts with '(' it is the subgenus (without parentheses) and
    words 3 and 4 follow; otherwise words 2 and 3. Missing parts are ''.
    """
    words = F.split(F.col(col), " ", -1)

    def word(i: int) -> Column:
        return F.coalesce(F.get(words, i - 1), F.lit(""))

    has_sub = word(2).startswith("(")
    sub = F.regexp_replace(F.regexp_replace(word(2), r"^\(", ""), r"\)$", "")
    return species.select(
        F.col(col),
        F.when(has_sub, word(3)).otherwise(word(2)).alias("epithet"),
        F.when(has_sub, sub).otherwise(F.lit("")).alias("subgenus"),
        F.when(has_sub, word(4)).otherwise(word(3)).alias("infra"),
    )


def catalog_name_id(occ: DataFrame) -> DataFrame:
    """Per lineage: smallest non-blank accepted name code, else smallest
    non-blank name code, else NULL (code-point order)."""

    def smallest(c: str) -> Column:
        v = F.when(F.coalesce(F.col(c), F.lit("")) != "", F.col(c))
        return F.min(v)

    agg = occ.groupBy(*RANKS).agg(smallest("accepted_name_id").alias("_a"), smallest("name_id").alias("_n"))
    return agg.select(*RANKS, F.coalesce("_a", "_n").alias("catalog_id"))


def rank_catalog(occ: DataFrame, grids: DataFrame) -> DataFrame:
    """Seven rank rows with the count of distinct non-blank names per rank
    and the ascending list of available grid ids."""
    spark = occ.sparkSession
    stacked = occ.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("id"), F.col(c).alias("name")) for i, _, c in RANK_ROWS])
        ).alias("r")
    ).select("r.id", "r.name")
    sizes = stacked.where(F.col("name") != "").groupBy("id").agg(F.count_distinct("name").alias("level_size"))
    ranks = spark.createDataFrame(RANK_ROWS, "id int, rank string, rank_column string")
    rank_ids = F.array(*[F.lit(i) for i, _, _ in RANK_ROWS])
    available = (
        grids.select(F.explode(rank_ids).alias("id"), "grid_id")
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("grid_id")).alias("available_grids"))
    )
    ranked = ranks.join(sizes, "id", "left").withColumn("level_size", F.coalesce("level_size", F.lit(0)).cast("long"))
    return ranked.join(available, "id", "left").withColumn(
        "available_grids", F.coalesce("available_grids", F.array().cast("array<int>"))
    )


def taxon_children(occ: DataFrame, rank: str, value: str, next_rank: str) -> DataFrame:
    """Distinct non-blank ``next_rank`` names under ``rank == value``
    (exact, case-sensitive); ``value`` is the column name of the lower rank."""
    _check_rank(rank)
    _check_rank(next_rank)
    return (
        occ.where(F.col(rank) == value)
        .where(F.col(next_rank) != "")
        .select(F.lit(next_rank).alias("value"), F.col(next_rank).alias("label"))
        .distinct()
    )


def taxon_rollup(ids: DataFrame, rank: str) -> DataFrame:
    """Group species under ``rank`` and all its ancestors, so homonyms in
    different parents stay apart; ``level_id`` lists their ids ascending."""
    _check_rank(rank)
    depth = RANKS.index(rank) + 1
    keys = RANKS[:depth]
    return (
        ids.where(F.col(rank) != "")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("species_id")).alias("level_id"))
    )


def taxon_tree(ids: DataFrame, page_size: int = 10) -> DataFrame:
    """Every taxon of all ranks with its ancestors, species ids, position and page.

    All ranks are grouped in one pass. ``pos`` numbers the taxa of a rank by name,
    then by their ancestors from kingdom down, in parallel for each beginning of a
    name. Columns below the taxon's rank are NULL.
    """
    taxa = [
        F.struct(F.lit(i).alias("rank_id"), F.col(rank).alias("_name"), *[(F.col(c) if j < i else F.lit(None).cast("string")).alias(c) for j, c in enumerate(RANKS)])
        for i, _, rank in RANK_ROWS
    ]
    rows = ids.select("species_id", F.explode(F.array(*taxa)).alias("t")).select("species_id", "t.*").where("_name <> ''")
    grouped = rows.groupBy("rank_id", "_name", *RANKS).agg(F.array_sort(F.collect_list("species_id")).alias("level_id"))
    order = [F.asc("_name"), *[F.asc(c) for c in RANKS]]
    placed = global_rank(grouped, order, [F.substring("_name", 1, 3)], partition=["rank_id"], name="pos")
    page = F.floor((F.col("pos") - 1) / page_size) + 1
    return placed.select("rank_id", "pos", page.cast("long").alias("page"), *RANKS, "level_id", F.size("level_id").alias("n"))


def taxon_page(rollup: DataFrame, rank: str, offset: int = 0, limit: int = 10) -> DataFrame:
    """One page of the rollup ordered by the taxon name, then its ancestors."""
    depth = RANKS.index(rank) + 1
    keys = RANKS[:depth]
    order = [binary(rank).asc()] + [binary(c).asc() for c in keys if c != rank]
    page = rollup.orderBy(*order).offset(offset).limit(limit) if offset else rollup.orderBy(*order).limit(limit)
    return page


def prefix_filter(filters: Mapping[str, Sequence[str]]) -> Column:
    """Case-insensitive literal prefix match: any prefix within a rank, all
    ranks together. Unknown ranks raise."""
    cond = F.lit(True)
    for rank, prefixes in filters.items():
        _check_rank(rank)
        if not prefixes:
            continue
        low = F.lower(F.coalesce(F.col(rank), F.lit("")))
        any_of = F.lit(False)
        for p in prefixes:
            any_of = any_of | low.startswith(F.lit(p.lower()))
        cond = cond & any_of
    return cond


def _check_rank(rank: str) -> None:
    if rank not in RANKS:
        raise ValueError(f"unknown rank {rank!r}; expected one of {RANKS}")
