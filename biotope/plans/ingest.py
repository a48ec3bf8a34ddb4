"""Load jobs: CSV deliveries to raw records, rejects, occurrences and the
species catalogue, and batch-by-batch appends of delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.operators.loading import append_batches, append_new, table_exists
from biotope.operators.records import RANKS, blank_columns, first_arrivals
from biotope.operators.taxonomy import assign_species_id, new_species_ids, species_catalog, species_surrogate_id
from biotope.operators.validate import coerce_numbers, failed_checks
from biotope.plans.inputs import Inputs
from biotope.sources.delimited import column_order, named_fields, parse_lines
from biotope.session import scratch_path, stored
from biotope.sources.sinks import write_table


def csv_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that parse into the listed fields, one string column each."""
    inp = Inputs(spark, base_dir)
    names = column_order(inp.csv_columns)
    return named_fields(parse_lines(inp.csv_lines, names), names)


def validated(lines: DataFrame, names: list[str]) -> DataFrame:
    """Every line with ``accepted`` and ``reasons`` (``['parse']`` when it
    does not split into the fields), plus the named string fields."""
    parsed = parse_lines(lines, names)
    fields = parsed.select(
        "line_id",
        "_parsed",
        *[F.when(F.col("_parsed"), F.col("_fields")[i]).alias(n) for i, n in enumerate(names)],
    )
    reasons = F.when(F.col("_parsed"), failed_checks(fields)).otherwise(F.array(F.lit("parse")))
    out = fields.withColumn("reasons", reasons).drop("_parsed")
    return out.withColumn("accepted", F.size("reasons") == 0)


def reject_invalid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line accepted or rejected, with the failed checks."""
    inp = Inputs(spark, base_dir)
    names = column_order(inp.csv_columns)
    return validated(inp.csv_lines, names).select("line_id", "accepted", "reasons")


def coerce_numeric_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates, altitude and uncertainty of parsed lines as numbers."""
    inp = Inputs(spark, base_dir)
    names = column_order(inp.csv_columns)
    raw = named_fields(parse_lines(inp.csv_lines, names), names)
    return coerce_numbers(raw).select("line_id", "lat", "lon", "altitude", "uncertainty")


def dedup_append_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append specimen_records batch by batch into an empty record table;
    each record id keeps its first-arrived version."""
    records = Inputs(spark, base_dir).records
    path = scratch_path(spark, "records")
    append_batches(records, path, scratch_path(spark, "deliveries"))
    return spark.read.parquet(path).select("record_id", "batch_no", "loaded_at", "updated_on", "species")


def checked_lines(lines: DataFrame, names: list[str]) -> DataFrame:
    """The delivered lines with ``outcome``: 'accepted', 'duplicate' or 'rejected'.

    Among valid lines the first by ``line_id`` wins each record id. Lines are
    parsed and checked once and stored.
    """
    checked = stored(validated(lines, names), "checked_lines")
    # A partial-then-final minimum, joined back on the unique line id, so a record
    # id repeated on many lines never lands in one task.
    firsts = checked.where("accepted").groupBy("record_id").agg(F.min("line_id").alias("line_id")).select("line_id", F.lit(True).alias("_first"))
    outcome = F.when(~F.col("accepted"), "rejected").when(F.col("_first"), "accepted").otherwise("duplicate")
    return checked.join(firsts, "line_id", "left").withColumn("outcome", outcome).drop("_first")


def build_warehouse(lines: DataFrame, columns: DataFrame, prefix: str = "") -> DataFrame:
    """Load a CSV delivery into the warehouse tables and return per-outcome
    line counts ('accepted', 'duplicate', 'rejected').

    Tables written (replaced on each run, so a rerun changes nothing):
    ``rejected_lines`` (line id, reasons), ``raw_records`` (accepted, typed),
    ``occurrences`` (blanked taxonomy with species ids) and ``species``.
    """
    names = column_order(columns)
    checked = checked_lines(lines, names)
    write_table(checked.where("outcome = 'rejected'").select("line_id", "reasons"), prefix + "rejected_lines")
    raw = coerce_numbers(checked.where("outcome = 'accepted'").select("line_id", *names))
    raw = write_table(raw, prefix + "raw_records", cluster_by=["record_id"])
    occ = blank_columns(raw)
    ids = write_table(species_surrogate_id(species_catalog(occ)), prefix + "species", cluster_by=["species_id"])
    write_table(assign_species_id(occ, ids), prefix + "occurrences", cluster_by=["species_id", "record_id"])
    return checked.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


class RecordStore:
    """A growing table of records and the species ids given to their lineages.

    Both tables only ever get new rows, so ids handed out once stay valid, and
    loading a delivery again changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.records_path, self.species_path, self.rejected_path = (f"{folder}/{t}" for t in ("records", "species", "rejected_lines"))

    def add(self, records: DataFrame, delivery: str) -> None:
        """Take in the records, one per id, that the store doesn't have yet."""
        append_new(records.withColumn("delivery", F.lit(delivery)), self.records_path)
        lineages = blank_columns(self.spark.read.parquet(self.records_path).select(*RANKS)).distinct()
        known = table_exists(self.spark, self.species_path)
        ids = new_species_ids(self.species(), lineages) if known else species_surrogate_id(lineages)
        # Stored before it is appended: the table can't be read and written at once.
        stored(ids, "new_species").write.mode("append").parquet(self.species_path)

    def add_lines(self, lines: DataFrame, columns: DataFrame, delivery: str) -> None:
        """Take in a CSV delivery; rejected lines are kept apart with their reasons."""
        names = column_order(columns)
        checked = stored(checked_lines(lines, names), "delivery")
        rejected = checked.where("outcome = 'rejected'").select("line_id", "reasons")
        rejected.write.mode("overwrite").parquet(f"{self.rejected_path}/delivery={delivery}")
        typed = coerce_numbers(checked.where("outcome = 'accepted'").select("line_id", *names))
        schema = self.spark.read.parquet(self.records_path).drop("delivery").schema
        fields = [F.col(f.name).try_cast(f.dataType) if f.name in typed.columns else F.lit(None).cast(f.dataType) for f in schema]
        self.add(typed.select(*[c.alias(f.name) for c, f in zip(fields, schema)]), delivery)

    def species(self) -> DataFrame:
        """``species_id`` and the ranks of every lineage."""
        return self.spark.read.parquet(self.species_path)

    def catalogue(self, delivery: str) -> DataFrame:
        """Every lineage with its number of records, and how many of them came with ``delivery``."""
        records = blank_columns(self.spark.read.parquet(self.records_path).select(*RANKS, "delivery"))
        new = F.count_if(F.col("delivery") == delivery)
        counts = records.groupBy(*RANKS).agg(F.count(F.lit(1)).alias("records"), new.alias("new_records"))
        listed = self.species().join(counts, RANKS)
        return listed.select("species_id", *RANKS, "records", "new_records", (F.col("records") == F.col("new_records")).alias("is_new"))


def warehouse_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the CSV delivery into a store that holds the delivered records
    already, and return the species catalogue brought up to date."""
    inp = Inputs(spark, base_dir)
    store = RecordStore(spark, scratch_path(spark, "record_store"))
    store.add(first_arrivals(inp.records), "stock")
    store.add_lines(inp.csv_lines, inp.csv_columns, "csv")
    return store.catalogue("csv")


def build_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole load of the CSV delivery; returns the outcome summary."""
    inp = Inputs(spark, base_dir)
    return build_warehouse(inp.csv_lines, inp.csv_columns)
