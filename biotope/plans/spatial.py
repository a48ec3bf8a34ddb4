"""Space jobs: generated grids, areas and regions as cell sets, raster
layers as bin cells, and presence on every resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.functions.dates import collection_year
from biotope.functions.lineage import lineage_json
from biotope.operators.filters import dated_filter, fossil_filter
from biotope.operators.grid import grid_centroids, grid_polygons, grid_refined, points_to_cells
from biotope.operators.presence import as_presence, bin_cells, cell_sets, species_cells, write_presence
from biotope.operators.presence import items_in_cells as present_items
from biotope.operators.records import RANKS, georeferenced, lineage_of_most_frequent
from biotope.operators.spatial import area_cells, locate_points, region_cells
from biotope.operators.taxonomy import species_surrogate_id
from biotope.plans.inputs import Inputs
from biotope.session import stored
from biotope.sources.sinks import read_table, run_path, write_json_lines

GRID = 1


def grid_polygons_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of every catalogue grid with index and rectangle."""
    return grid_polygons(Inputs(spark, base_dir).all_specs)


def grid_centroids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre point of every cell of every grid."""
    return grid_centroids(Inputs(spark, base_dir).all_specs)


def grid_refined_job(spark: SparkSession, base_dir: str, grid: int = 2, nsegs: int = 3) -> DataFrame:
    """Cells of one grid as rings with sides cut into ``nsegs`` steps."""
    return grid_refined(Inputs(spark, base_dir).specs(grid), grid, nsegs).select("cell", "ring", "n_vertices")


def region_cells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of grid 1 meeting each region."""
    inp = Inputs(spark, base_dir)
    return region_cells(inp.specs(GRID), None, inp.areas, inp.regions).select("region_id", "cell")


def _in_region(inp: Inputs, region: int, occ: DataFrame | None = None) -> DataFrame:
    """(record_id, area_id) of georeferenced records (default: all) inside the region."""
    pts = georeferenced(inp.occ if occ is None else occ).select("record_id", "lon", "lat")
    located = locate_points(pts, inp.areas)
    members = inp.regions.where(F.col("region_id") == region).select("area_id").distinct()
    return located.join(members, "area_id", "left_semi")


def points_in_region(spark: SparkSession, base_dir: str, region: int = 3) -> DataFrame:
    """Records whose point lies in an area of the region, with the area."""
    return _in_region(Inputs(spark, base_dir), region).select("record_id", "area_id")


def continent_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of grid 1 meeting any country of each continent."""
    inp = Inputs(spark, base_dir)
    ac = area_cells(inp.areas, inp.specs(GRID))
    return ac.join(inp.areas.select("area_id", "continent"), "area_id").select("continent", "cell").distinct()


def region_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and grid: number of countries and of cells meeting it."""
    inp = Inputs(spark, base_dir)
    countries = inp.regions.groupBy("region_id").agg(F.count_distinct("area_id").alias("countries"))
    cells = (
        region_cells(inp.all_specs, None, inp.areas, inp.regions)
        .groupBy("region_id", "grid_id")
        .agg(F.count(F.lit(1)).alias("cells"))
    )
    grid_ids = F.array(*[F.lit(s.grid_id) for s in inp.all_specs])
    keyed = inp.regions.select("region_id").distinct().select("region_id", F.explode(grid_ids).alias("grid_id"))
    return (
        keyed.join(countries, "region_id")
        .join(cells, ["region_id", "grid_id"], "left")
        .select("region_id", "grid_id", "countries", F.coalesce("cells", F.lit(0)).cast("long").alias("cells"))
    )


def grid_geojson(spark: SparkSession, base_dir: str, grid: int = 2, region: int = 1) -> DataFrame:
    """GeoJSON polygon features of a region's cells, written as JSON lines;
    returns the cells with the bounds of their rings."""
    inp = Inputs(spark, base_dir)
    rc = region_cells(inp.specs(grid), None, inp.areas, inp.regions).where(F.col("region_id") == region)
    cells = grid_polygons(inp.specs(grid)).join(rc.select("grid_id", "cell"), ["grid_id", "cell"], "left_semi")

    def pt(x: str, y: str):
        return F.array(F.col(x), F.col(y))

    ring = F.array(pt("x0", "y0"), pt("x1", "y0"), pt("x1", "y1"), pt("x0", "y1"), pt("x0", "y0"))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")).alias("geometry"),
        F.struct(F.col("cell")).alias("properties"),
    )
    folder = write_json_lines(cells.select(F.to_json(feature).alias("doc")), f"grid_geojson_{grid}_{region}")
    docs = spark.read.text(folder).select(
        F.from_json("value", "geometry struct<coordinates: array<array<array<double>>>>, properties struct<cell: long>").alias("f")
    )
    coords = F.col("f.geometry.coordinates")[0]
    return docs.select(
        F.col("f.properties.cell").alias("cell"),
        F.array_min(F.transform(coords, lambda p: p[0])).alias("x0"),
        F.array_min(F.transform(coords, lambda p: p[1])).alias("y0"),
        F.array_max(F.transform(coords, lambda p: p[0])).alias("x1"),
        F.array_max(F.transform(coords, lambda p: p[1])).alias("y1"),
    )


def raster_to_cells(spark: SparkSession, base_dir: str, grid: int = GRID) -> DataFrame:
    """Per bin, the sorted cells holding its pixels; bins without pixels get
    an empty list."""
    inp = Inputs(spark, base_dir)
    return _bin_sets(inp, grid)


def _bin_sets(inp: Inputs, grid: int, layer: str | None = None) -> DataFrame:
    bins = inp.bins if layer is None else inp.bins.where(F.col("layer") == layer)
    sets = cell_sets(bin_cells(inp.pixels, bins, inp.specs(grid)), ["bin_id"])
    out = bins.select("bin_id").join(sets, "bin_id", "left")
    return out.select(
        "bin_id",
        F.coalesce("cells", F.array().cast("array<bigint>")).alias("cells"),
        F.coalesce("n", F.lit(0)).cast("int").alias("n"),
    )


def refresh_bin_cells(spark: SparkSession, base_dir: str, layer: str = "bio12") -> DataFrame:
    """Stored cells (grid 2) with the bins of one layer replaced by cells
    freshly derived on grid 1; other bins keep theirs, none are added."""
    inp = Inputs(spark, base_dir)
    stored = _bin_sets(inp, 2).select("bin_id", "cells")
    fresh = cell_sets(bin_cells(inp.pixels, inp.bins.where(F.col("layer") == layer), inp.specs(GRID)), ["bin_id"])
    fresh = fresh.select("bin_id", F.col("cells").alias("_new"))
    return stored.join(fresh, "bin_id", "left").select("bin_id", F.coalesce("_new", "cells").alias("cells"))


def layer_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per layer: bins, distinct labels and grid-1 cells with data."""
    inp = Inputs(spark, base_dir)
    bins = inp.bins.groupBy("layer").agg(
        F.count(F.lit(1)).alias("bins"), F.count_distinct("label").alias("labelled")
    )
    px = inp.pixels.where(F.col("category").isNotNull()).select("layer", "x", "y")
    cells = (
        points_to_cells(px, inp.specs(GRID), x="x", y="y")
        .groupBy("layer")
        .agg(F.count_distinct("cell").alias("cells"))
    )
    return bins.join(cells, "layer", "left").select(
        "layer", "bins", "labelled", F.coalesce("cells", F.lit(0)).cast("long").alias("cells")
    )


def multi_resolution_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupied cell count of each species on every grid."""
    inp = Inputs(spark, base_dir)
    sp = species_cells(inp.occ, inp.all_specs)
    return sp.groupBy("grid_id", "species").agg(F.count(F.lit(1)).alias("n"))


def store_presence(inp: Inputs) -> DataFrame:
    """Write species and bin presence on every grid, one folder per grid, and
    return the stored table."""
    specs = inp.all_specs
    presence = as_presence(species_cells(inp.occ, specs), bin_cells(inp.pixels, inp.bins, specs))
    path = run_path(inp.spark, "presence")
    write_presence(presence, path)
    return read_table(inp.spark, "presence", path)


def presence_table_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store presence on all grids and report rows and distinct items per (grid, kind)."""
    return store_presence(Inputs(spark, base_dir)).groupBy("grid_id", "kind").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("item").alias("items")
    ).select(F.col("grid_id").cast("int"), "kind", "rows", "items")


def presence_request(
    spark: SparkSession, base_dir: str, grid: int = 3, kingdom: str = "Plantae", min_records: int = 5
) -> DataFrame:
    """Cells of the requested species ids on a grid, for ids with more than
    ``min_records`` dated records that have a point and aren't fossils.

    The ids asked for are those of one kingdom. An id whose points all lie off the
    grid has no cells.
    """
    inp = Inputs(spark, base_dir)
    ids = species_surrogate_id(inp.catalog).where(F.col("kingdom") == kingdom)
    occ = georeferenced(dated_filter(fossil_filter(inp.occ, include_fossils=False), include_undated=False))
    records = stored(occ.join(ids, RANKS).select("species_id", "lon", "lat"), "requested_records")
    counts = records.groupBy("species_id").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > min_records)
    cells = points_to_cells(records, inp.specs(grid)).select("species_id", "cell").distinct()
    found = counts.join(ids.select("species_id", lineage_json("family").alias("lineage")), "species_id")
    out = found.join(cell_sets(cells, ["species_id"]), "species_id", "left")
    no_cells = F.array().cast("array<bigint>")
    return out.select("species_id", "lineage", "records", F.coalesce("cells", no_cells).alias("cells"), F.coalesce("n", F.lit(0)).cast("int").alias("n"))


def country_checklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species recorded in each country, by where the points lie, with the number
    of records and the first and last year."""
    inp = Inputs(spark, base_dir)
    occ = stored(georeferenced(inp.occ).where("species <> ''").select("record_id", "species", "lon", "lat", "event_date"), "located_records")
    year = collection_year(F.col("event_date"))
    listed = (
        occ.join(locate_points(occ, inp.areas), "record_id")
        .groupBy("area_id", "species")
        .agg(F.count(F.lit(1)).alias("records"), F.min(year).alias("first_year"), F.max(year).alias("last_year"))
    )
    return listed.join(inp.areas.select("area_id", "country"), "area_id").select("area_id", "country", "species", "records", "first_year", "last_year")


def species_cell_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per species, the sorted distinct occupied cells of grid 1 and their count."""
    inp = Inputs(spark, base_dir)
    return cell_sets(species_cells(inp.occ, inp.specs(GRID)), ["species"])


def points_to_cells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (species, cell) of grid 1, closed borders."""
    inp = Inputs(spark, base_dir)
    return species_cells(inp.occ, inp.specs(GRID)).select("species", "cell")


def species_presence(spark: SparkSession, base_dir: str, kingdom: str = "Animalia") -> DataFrame:
    """Per species of a kingdom (fossils excluded): lineage, cells and count;
    species whose points are all off the grid get an empty list."""
    inp = Inputs(spark, base_dir)
    occ = inp.occ.where((F.col("kingdom") == kingdom) & (F.col("fossil") == "NO"))
    pts = georeferenced(occ)
    sets = cell_sets(species_cells(pts, inp.specs(GRID)), ["species"])
    lineages = pts.groupBy(*RANKS).agg(F.count(F.lit(1)).alias("_r"))
    best = lineages.groupBy("species").agg(
        F.min(F.struct((-F.col("_r")).alias("r"), *[F.col(c) for c in RANKS[:6]])).alias("l")
    )
    lineage = F.to_json(F.struct(*[F.col("l")[c].alias(c) for c in RANKS[:6]]))
    out = best.select("species", lineage.alias("lineage")).join(sets, "species", "left")
    return out.select(
        "species",
        "lineage",
        F.coalesce("cells", F.array().cast("array<bigint>")).alias("cells"),
        F.coalesce("n", F.lit(0)).cast("int").alias("n"),
    )


def taxon_group_cells(spark: SparkSession, base_dir: str, region: int = 1) -> DataFrame:
    """Cells of grid 1 occupied inside a region by any species of the most
    frequent species' family."""
    return _taxon_group_cells(Inputs(spark, base_dir), region).select("cell")


def _taxon_group_cells(inp: Inputs, region: int) -> DataFrame:
    family = lineage_of_most_frequent(inp.occ).select("family")
    group = stored(georeferenced(inp.occ.join(family, "family", "left_semi")), "family_records")
    recs = group.join(_in_region(inp, region, group), "record_id", "left_semi")
    return species_cells(recs, inp.specs(GRID)).select("grid_id", "cell").distinct()


def items_in_cells(spark: SparkSession, base_dir: str, divisor: int = 97) -> DataFrame:
    """Every species and bin present in a given set of grid-1 cells; the
    set here is the cells whose id is a multiple of ``divisor``, taken from
    the generated grid."""
    inp = Inputs(spark, base_dir)
    specs = inp.specs(GRID)
    presence = as_presence(species_cells(inp.occ, specs), bin_cells(inp.pixels, inp.bins, specs))
    chosen = grid_polygons(specs).where(F.col("cell") % divisor == 0)
    return present_items(presence, chosen).select("cell", "kind", "item")


def cell_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cell, the number of distinct species and bins present."""
    inp = Inputs(spark, base_dir)
    specs = inp.specs(GRID)
    presence = as_presence(species_cells(inp.occ, specs), bin_cells(inp.pixels, inp.bins, specs))
    return presence.groupBy("cell").agg(
        F.count_distinct(F.when(F.col("kind") == "species", F.col("item"))).alias("species_n"),
        F.count_distinct(F.when(F.col("kind") == "bin", F.col("item"))).alias("bins_n"),
    )


def cell_richness(spark: SparkSession, base_dir: str, kingdom: str = "Plantae") -> DataFrame:
    """Distinct species per grid-1 cell for one kingdom."""
    inp = Inputs(spark, base_dir)
    group = inp.occ.where(F.col("kingdom") == kingdom)
    return species_cells(group, inp.specs(GRID)).groupBy("cell").agg(F.count(F.lit(1)).alias("richness"))


def taxon_species_counts(
    spark: SparkSession, base_dir: str, rank: str = "family", parent: str = "kingdom", value: str = "Animalia", region: int = 1
) -> DataFrame:
    """Distinct species under each taxon of ``rank`` below a parent taxon,
    counting only records inside a region."""
    inp = Inputs(spark, base_dir)
    group = stored(inp.occ.where(F.col(parent) == value), "group_records")
    recs = group.join(_in_region(inp, region, group), "record_id", "left_semi")
    return (
        recs.where(F.col(rank) != "")
        .groupBy(rank)
        .agg(F.count_distinct(F.when(F.col("species") != "", F.col("species"))).alias("species"))
    )


def json_export(spark: SparkSession, base_dir: str, grid: int = GRID) -> DataFrame:
    """One JSON document per species with points on the grid: lineage,
    sorted cells and their count; returns species and n read back."""
    inp = Inputs(spark, base_dir)
    sets = cell_sets(species_cells(inp.occ, inp.specs(grid)), ["species"])
    lineages = georeferenced(inp.occ).groupBy(*RANKS).agg(F.count(F.lit(1)).alias("_r"))
    best = lineages.groupBy("species").agg(
        F.min(F.struct((-F.col("_r")).alias("r"), *[F.col(c) for c in RANKS[:6]])).alias("l")
    )
    docs = sets.join(best, "species").select(
        F.to_json(
            F.struct(
                "species",
                F.struct(*[F.col("l")[c].alias(c) for c in RANKS[:6]]).alias("lineage"),
                "cells",
                "n",
            )
        ).alias("doc")
    )
    folder = write_json_lines(docs, f"species_presence_{grid}")
    back = spark.read.text(folder).select(F.from_json("value", "species string, n long").alias("d"))
    return back.select("d.species", "d.n")
