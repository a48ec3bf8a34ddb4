"""Catalogue jobs: the species table, its ids, name parts and taxonomy
browsing, plus record-level filters and cleaning summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biotope.functions.dates import collection_year
from biotope.functions.lineage import lineage_json
from biotope.operators.filters import (
    dated_filter,
    fossil_filter,
    min_records_filter,
    year_range_filter,
)
from biotope.operators.grid import points_to_cells
from biotope.operators.records import (
    BLANKED_COLUMNS,
    RANKS,
    georeferenced,
    has_point,
    lineage_of_most_frequent,
    most_frequent_species,
)
from biotope.operators.taxonomy import (
    assign_species_id,
    catalog_name_id,
    complete_lineages,
    prefix_filter,
    rank_catalog,
    split_species_names,
    species_surrogate_id,
    taxon_children,
    taxon_page,
    taxon_rollup,
    taxon_tree,
)
from biotope.plans.inputs import Inputs
from biotope.sources.sinks import write_run


def species_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct seven-rank lineages with their record counts."""
    return write_run(Inputs(spark, base_dir).catalog.select(*RANKS, "records"), "species")


def species_surrogate_id_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible dense ids 1..n in lineage order."""
    return species_surrogate_id(Inputs(spark, base_dir).catalog)


def split_species_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epithet, subgenus and infraspecific part of each species text."""
    species = Inputs(spark, base_dir).occurrences("species").distinct()
    return split_species_names(species)


def catalog_name_id_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One catalogue name code per lineage."""
    return catalog_name_id(Inputs(spark, base_dir).occurrences(*RANKS, "accepted_name_id", "name_id"))


def assign_species_id_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every deduplicated record with its lineage's species id."""
    inp = Inputs(spark, base_dir)
    ids = species_surrogate_id(inp.catalog)
    assigned = assign_species_id(inp.occ.select("record_id", *RANKS), ids).select("record_id", "species_id")
    # The record id splits the many records of a common species among tasks.
    return write_run(assigned, "occurrence_species", cluster_by=["species_id", "record_id"])


def rank_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven ranks with their level sizes and available grids."""
    inp = Inputs(spark, base_dir)
    return write_run(rank_catalog(inp.occ, inp.grids).select("id", "rank_column", "level_size", "available_grids"), "ranks")


def taxon_children_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Families under kingdom 'Plantae'."""
    return taxon_children(Inputs(spark, base_dir).occurrences("kingdom", "family"), "kingdom", "Plantae", "family")


def taxon_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species ids grouped by genus and its ancestors."""
    inp = Inputs(spark, base_dir)
    return taxon_rollup(species_surrogate_id(inp.catalog), "genus")


def taxon_page_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first page of ten genus groups."""
    inp = Inputs(spark, base_dir)
    page = taxon_page(taxon_rollup(species_surrogate_id(inp.catalog), "genus"), "genus", 0, 10)
    order = [F.col("genus"), *[F.col(c) for c in RANKS[:5]]]
    return page.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
        "genus",
        "family",
        F.size("level_id").alias("n"),
    )


def taxon_tree_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every taxon of all seven ranks, with its ancestors, species ids and page."""
    return taxon_tree(species_surrogate_id(Inputs(spark, base_dir).catalog))


def taxon_prefix_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species of kingdoms starting 'plant' or 'fun' and genera starting 'a'
    or 'b', case-insensitively."""
    inp = Inputs(spark, base_dir)
    ids = species_surrogate_id(inp.catalog)
    cond = prefix_filter({"kingdom": ["plant", "FUN"], "genus": ["a", "b"]})
    return ids.where(cond & (F.col("species") != "")).select("species_id", "species")


def complete_lineage_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species and family of lineages usable as covariates."""
    return complete_lineages(Inputs(spark, base_dir).catalog).select("species", "family").distinct()


def lineage_json_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lineage as a JSON object from kingdom to family."""
    cat = Inputs(spark, base_dir).catalog
    return cat.select("species", "genus", lineage_json("family").alias("lineage")).distinct()


def fossil_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records kept when fossils are excluded."""
    return fossil_filter(Inputs(spark, base_dir).occurrences("record_id", "fossil"), include_fossils=False).select("record_id")


def dated_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records kept when undated ones are dropped."""
    return dated_filter(Inputs(spark, base_dir).occurrences("record_id", "event_date"), include_undated=False).select("record_id")


def year_range_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records collected from 1950 to 1999."""
    occ = Inputs(spark, base_dir).occurrences("record_id", "event_date")
    kept = year_range_filter(occ, 1950, 1999, include_undated=False)
    return kept.select("record_id", collection_year(F.col("event_date")).alias("year"))


def min_records_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species with more than five georeferenced non-fossil records."""
    occ = Inputs(spark, base_dir).occurrences("species", "lon", "lat", "fossil")
    occ = fossil_filter(occ, include_fossils=False)
    return min_records_filter(occ, 5)


def select_variables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Covariate species of the target's class plus the bins of 'bio01'."""
    inp = Inputs(spark, base_dir)
    hot = lineage_of_most_frequent(inp.occ).select("class_name")
    species = (
        inp.catalog.join(hot, "class_name", "left_semi")
        .where(F.col("species") != "")
        .select(F.lit("species").alias("kind"), F.col("species").alias("item"))
        .distinct()
    )
    bins = inp.bins.where(F.col("layer") == "bio01").select(
        F.lit("bin").alias("kind"), F.col("bin_id").cast("string").alias("item")
    )
    return species.unionByName(bins)


def project_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned occurrence table's kept columns and point flag."""
    occ = Inputs(spark, base_dir).occurrences("record_id", *RANKS, "event_date", "project", "lon", "lat")
    return write_run(occ.select("record_id", *RANKS, "event_date", "project", has_point().alias("has_point")), "occurrences")


def blank_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per blanked column, how many values are NULL and how many already ''."""
    rec = Inputs(spark, base_dir).records
    aggs = []
    for c in BLANKED_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__n"))
        aggs.append(F.count_if(F.col(c) == "").alias(f"{c}__b"))
    wide = rec.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("blanked"), F.col(f"{c}__b").alias("already_blank"))
                    for c in BLANKED_COLUMNS
                ]
            )
        ).alias("s")
    )
    return stacked.select("s.column_name", "s.blanked", "s.already_blank")


def georeference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record counts per point status: ok, missing, out_of_range."""
    occ = Inputs(spark, base_dir).occurrences("lon", "lat")
    lon, lat = F.col("lon"), F.col("lat")
    status = (
        F.when(~has_point(), "missing")
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "out_of_range")
        .otherwise("ok")
    )
    return occ.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("records"))


def species_search(spark: SparkSession, base_dir: str, text: str = "lo", limit: int = 25) -> DataFrame:
    """Lineages whose species contains ``text`` (any case), most recorded first."""
    cat = Inputs(spark, base_dir).catalog
    hits = cat.where(F.lower(F.col("species")).contains(text.lower()))
    order = [F.desc("records"), F.asc("species"), *[F.asc(c) for c in RANKS[:6]]]
    top = hits.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "species", "records")


def resolve_species_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Look names up in the catalogue; unmatched names get a NULL id.

    The name list is derived from the catalogue itself: the species of every
    seventh id, the same names upper-cased, and one name that is absent.
    """
    ids = species_surrogate_id(Inputs(spark, base_dir).catalog)
    picked = ids.where(F.col("species_id") % 7 == 0).select(F.col("species").alias("name"))
    names = picked.unionByName(picked.select(F.upper("name").alias("name"))).unionByName(
        spark.createDataFrame([("Nomen nudum",)], "name string")
    ).distinct()
    return names.join(ids.select(F.col("species").alias("name"), "species_id"), "name", "left")


def species_records(spark: SparkSession, base_dir: str, grid: int = 1) -> DataFrame:
    """Records of the most frequent species with cell, year, url and total."""
    inp = Inputs(spark, base_dir)
    occ = inp.occurrences("record_id", "species", "lon", "lat", "event_date", "url")
    target = most_frequent_species(occ)
    recs = georeferenced(occ).join(target, "species", "left_semi").select(
        "species", "record_id", "lon", "lat", "event_date", "url"
    )
    cells = points_to_cells(recs.select("record_id", "lon", "lat"), inp.specs(grid)).select("record_id", "cell")
    totals = recs.groupBy("species").agg(F.count(F.lit(1)).alias("total"))
    out = recs.join(cells, "record_id", "left").join(totals, "species")
    return out.select("record_id", "cell", collection_year(F.col("event_date")).alias("year"), "url", "total")
