"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values are 2-place decimals; buckets are found on their unscaled integers
# so that a value on a bucket border is placed exactly.
SCALE = 100


def equal_width_histogram(
    df: DataFrame,
    value: str,
    buckets: int,
    groups: Sequence[str] = (),
    count_name: str = "count",
) -> DataFrame:
    """Per group: ``buckets`` equal-width buckets over [min, max]; bucket b
    holds lo + (b-1)w <= v < lo + bw, the maximum goes to the last bucket,
    and everything is in bucket 1 when min equals max. One row per non-empty
    bucket with its count, min and max.

    The range per group is a one-row-per-group aggregate (a handful of
    groups such as measure names) joined back to the values.
    """
    groups = list(groups)
    vals = df.where(F.col(value).isNotNull()).withColumn(
        "_u", F.round(F.col(value).cast("decimal(38,6)") * SCALE).cast("long")
    )
    keyed = vals.withColumn("_g", F.lit(1)) if not groups else vals
    gkeys = groups or ["_g"]
    bounds = keyed.groupBy(*gkeys).agg(F.min("_u").alias("_lo"), F.max("_u").alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    raw = F.floor((F.col("_u") - F.col("_lo")) * buckets / span) + 1
    bucket = F.when(span == 0, F.lit(1)).otherwise(F.least(raw, F.lit(buckets))).cast("int")
    placed = keyed.join(bounds, gkeys).withColumn("bucket", bucket)
    out = placed.groupBy(*gkeys, "bucket").agg(
        F.count(F.lit(1)).alias(count_name),
        F.min(F.col(value)).cast("double").alias("min_value"),
        F.max(F.col(value)).cast("double").alias("max_value"),
    )
    return out.drop("_g") if not groups else out
