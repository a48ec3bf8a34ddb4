"""Lineage documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from biotope.operators.records import RANKS


def lineage_struct(down_to: str) -> Column:
    """Struct of the ranks from kingdom down to ``down_to`` (NULL as '')."""
    if down_to not in RANKS:
        raise ValueError(f"unknown rank {down_to!r}")
    keep = RANKS[: RANKS.index(down_to) + 1]
    return F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in keep])


def lineage_json(down_to: str) -> Column:
    """JSON object of the lineage from kingdom down to ``down_to``, keys in
    rank order; quotes are escaped and non-ASCII letters kept."""
    return F.to_json(lineage_struct(down_to))
