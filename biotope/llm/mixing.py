"""Mix sources to target weights by weighted fair queueing.

Each source should give its share of the mix at every moment, not only in the
end, so that training can stop anywhere. As in a fair network queue, every
document of a shuffled source gets a virtual finish time: the words that its
source has sent up to it, divided by the source's target. Sorted by that time,
all sources advance at the pace of their targets; the mix is cut where it
reaches its total size. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotope.llm.running import hash_range, running_total
from biotope.llm.tokens import WORD
from biotope.session import stored

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Times that a document may appear in the mix.
MAX_REPEATS = 3
#: Ranges that the virtual time up to the end of the mix is cut into.
TIME_RANGES = 16384


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source should give: ``source``, ``source_id``, ``source_size``, ``target``.

    All sources together give as many words as they have. They share them by
    weight; none gives over ``max_repeats`` times its size, and what it can't
    give is shared among the others. Sorted by the level at which a source is
    used up, the common level is the highest of those that remain after
    setting the used-up sources aside.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    cap = (F.col("source_size") * max_repeats).cast("double")
    known = totals.withColumn("source_id", number).withColumn("weight", weight).withColumn("cap", cap)
    used_up = Window.orderBy(F.col("cap") / F.col("weight"), "source_id")
    earlier, onwards = used_up.rowsBetween(Window.unboundedPreceding, -1), used_up.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    known = known.withColumn("level", left / F.sum("weight").over(onwards))
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return known.select("source", "source_id", "source_size", target.alias("target"))


def _schedule(documents: DataFrame, weights: Sequence[int], max_repeats: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The documents' ``size``, ``source_size`` and ``target``, and the rows of the
    mix: ``doc_id`` and ``position``, the words that come before it."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(documents.select("doc_id", "source", size.alias("size")), "document_sizes")
    targets = stored(source_targets(sizes, weights, max_repeats), "source_targets")
    sizes = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    one = sizes.groupBy("doc_id").agg(F.min(F.struct("source_id", "source_size", "target")).alias("s"), F.sum("size").alias("size"))
    one = one.where("size > 0").select("doc_id", "size", "s.*")
    # A source goes round once more than its target needs, so that the mix never lacks words at its end.
    rounds = F.least(F.lit(max_repeats), F.floor(F.col("target") / F.col("source_size")) + 1).cast("int")
    sent = one.withColumn("round", F.explode(F.sequence(F.lit(1), rounds)))
    sent = sent.withColumn("draw", F.xxhash64("doc_id", "round", F.lit(seed)))
    sent = running_total(sent, "size", "before", ["draw", "doc_id"], hash_range(F.col("draw")), ["source_id", "round"])
    finish = ((F.col("round") - 1) * F.col("source_size") + F.col("before") + F.col("size")) / F.col("target")
    sent = stored(sent.select("doc_id", "source_id", "size", finish.alias("finish")), "finish_times")
    span = F.least(F.floor(F.col("finish") * TIME_RANGES), F.lit(TIME_RANGES * (max_repeats + 1))).cast("int")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    # What comes after the end of the mix can be most of a large source with a small weight.
    queue = running_total(sent, "size", "position", ["finish", "source_id", "doc_id"], span, until=total)
    mix = queue.where(F.col("position") + F.col("size") <= total)
    return sizes, mix.select(F.col("doc_id").alias("taken_id"), "position")


def mixture_shares(documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """What the mix takes of every document.

    Takes ``doc_id``, ``text`` and ``source``. Returns per input row ``doc_id``,
    ``size`` (its words; a NULL text has none), ``source_size`` and ``target``
    of its source, and ``taken``: its words in the mix, repeats counted. A NULL
    source is a source of its own, after all others. Documents without words
    take no part; rows that repeat a ``doc_id`` are taken together. The same
    table gives the same mix in every run.
    """
    sizes, mix = _schedule(documents, weights, max_repeats, seed)
    times = mix.groupBy("taken_id").agg(F.count("position").alias("times"))
    taken = F.col("size") * F.coalesce("times", F.lit(0))
    joined = sizes.join(times, F.col("doc_id").eqNullSafe(F.col("taken_id")), "left")
    return joined.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mix_sources(documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mix itself: the documents in the order of their finish times.

    Needs ``doc_id``, ``text`` and ``source`` and keeps all columns. A document
    that is taken several times has as many rows.
    """
    _, mix = _schedule(documents, weights, max_repeats, seed)
    mix = mix.withColumnRenamed("position", "_position")
    out = documents.join(mix, documents["doc_id"].eqNullSafe(mix["taken_id"]))
    return out.repartitionByRange("_position").sortWithinPartitions("_position").select(*(documents[c] for c in documents.columns))
