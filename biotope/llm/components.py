"""Connected components of a link table, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops
    don't matter and rows with a NULL end are ignored. Returns ``node`` and
    ``component``, one row per node that has a link to another node; an empty
    table gives an empty result.

    Alternates the large-star and small-star steps: each node passes its
    neighbours on to the smallest node it knows, until every node points
    straight at its component's smallest. The number of steps grows with the
    logarithm of the size; each works on one table of links, kept in shared
    storage, and a node with very many links is an ordinary skewed join.
    """
    ordered = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = stored(ordered.where("u <> v").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
