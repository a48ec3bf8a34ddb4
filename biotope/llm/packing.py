"""Pack documents into training sequences of several permitted lengths.

Training wants sequences of a few fixed lengths, filled with whole documents as
far as possible. Best-fit packing, longest first, wastes least, but the usual
algorithm handles one document after another. Here it works on the number of
documents of each length: the plan for all documents of one length is a few
rows, however many there are, and every document finds its place in the plan by
its rank among those of its length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.llm.running import hash_range, running_total
from biotope.llm.tokens import GAP, WORD
from biotope.session import stored

#: Permitted sequence lengths in words.
CAPACITIES = (512, 1024, 2048, 4096)
#: What a sequence costs besides its length, in words: a fixed part, and attention,
#: which grows with the square of the length and doubles the cost at this length.
OVERHEAD = 16
ATTENTION = 16384


class Placement(NamedTuple):
    """Documents of one length, those of rank ``first`` to before ``end``: ``each``
    of them side by side from ``offset`` on, in every bin from number ``bin`` on.
    All these bins have one capacity and hold ``used`` words."""

    length: int
    first: int
    end: int
    each: int
    bin: int
    offset: int
    capacity: int
    used: int


class Bins(NamedTuple):
    """``bins`` equal bins from number ``bin`` on, filled with ``used`` words."""

    bin: int
    bins: int
    capacity: int
    used: int


def _filled(capacity: int, length: int, left: dict[int, int], lengths: list[int]) -> int:
    """Words that a new bin would hold if it took ``length`` and then always the
    longest document that still fits."""
    room, at = capacity, bisect_right(lengths, length)
    while at:
        size = lengths[at - 1]
        room -= min(room // size, left[size]) * size
        at = min(at - 1, bisect_right(lengths, room))
    return capacity - room


def _cost(capacity: int) -> float:
    return OVERHEAD + capacity + capacity**2 / ATTENTION


def plan_bins(histogram: dict[int, int], capacities: Sequence[int] = CAPACITIES) -> list[Placement]:
    """Place all documents, given how many there are of each length.

    Longest first, each goes into the open bin that it fills best. Where none
    has room, bins of the permitted length open that costs least per word it is
    going to hold. In the end each bin shrinks to the shortest permitted length
    that holds its contents. The result has a few rows for each length.
    """
    capacities = sorted(capacities)
    left = dict(histogram)
    lengths = sorted(left)
    rooms: list[int] = []
    open_bins: dict[int, list[Bins]] = {}
    placed: list[tuple[int, int, int, int, int, int]] = []
    new = 0

    def keep(bins: Bins) -> None:
        room = bins.capacity - bins.used
        if room not in open_bins:
            insort(rooms, room)
        open_bins.setdefault(room, []).append(bins)

    while lengths:
        length = lengths[-1]
        first = 0
        while left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fitting = [c for c in capacities if c >= length]
                best = min(fitting, key=lambda c: (_cost(c) / _filled(c, length, left, lengths), c))
                count = max(1, left[length] // (best // length))
                keep(Bins(new, count, best, 0))
                new += count
                continue
            room = rooms[at]
            own = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
            each = min(room // length, left[length])
            count = min(own.bins, left[length] // each)
            placed.append((length, first, each, own.bin, own.bin + count, own.used))
            keep(Bins(own.bin, count, own.capacity, own.used + each * length))
            if count < own.bins:
                keep(Bins(own.bin + count, own.bins - count, own.capacity, own.used))
            first += count * each
            left[length] -= count * each
        lengths.pop()

    filled = sorted(b for group in open_bins.values() for b in group if b.used)
    plan = []
    for length, first, each, low, high, offset in placed:
        at = bisect_right(filled, low, key=lambda b: b.bin) - 1
        while at < len(filled) and filled[at].bin < high:
            bins = filled[at]
            start, end = max(low, bins.bin), min(high, bins.bin + bins.bins)
            shrunk = min(c for c in capacities if c >= bins.used)
            plan.append(Placement(length, first + (start - low) * each, first + (end - low) * each, each, start, offset, shrunk, bins.used))
            at += 1
    return plan


def pack_documents(documents: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Give every document its place in a training sequence.

    Takes ``doc_id`` and ``text``. A document longer than the longest permitted
    sequence is cut into pieces of that length and a rest. Returns one row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` (its first word in the
    document), ``n_words``, ``bin_id``, ``capacity``, ``bin_words`` (filled
    words of the bin), ``bin_offset`` (words before the piece) and ``text``, from
    the piece's first word to its last. The texts of a bin, by offset, are its
    sequence. A document without words has one row with the empty text and
    without a bin. Repeated rows are packed each.
    """
    longest = max(capacities)
    # Possessive, so that the many repetitions take no stack.
    cut = F.regexp_extract_all("text", F.lit(f"{WORD}+(?:{GAP}+{WORD}+){{0,{longest - 1}}}+"), F.lit(0))
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), cut.alias("cut"))
    pieces = rows.select("doc_id", "row", F.posexplode_outer("cut").alias("piece", "text"))
    pieces = pieces.withColumns({"piece": F.coalesce("piece", F.lit(0)), "text": F.coalesce("text", F.lit(""))})
    start = F.col("piece").cast("long") * longest
    n_words = F.regexp_count("text", F.lit(WORD)).cast("int")
    pieces = stored(pieces.select("doc_id", "row", "piece", start.alias("start"), n_words.alias("n_words"), "text"), "pieces")

    # One row per length, at most as many as the longest sequence has words.
    histogram = {r["n_words"]: r["count"] for r in pieces.where("n_words > 0").groupBy("n_words").count().collect()}
    columns = "length int, first long, end long, each long, bin long, offset long, capacity int, used int"
    plan = documents.sparkSession.createDataFrame(plan_bins(histogram, capacities), columns)

    draw = F.xxhash64("doc_id", "piece")
    ranked = pieces.where("n_words > 0").drop("text").withColumns({"draw": draw, "one": F.lit(1)})
    ranked = running_total(ranked, "one", "rank", ["draw", "doc_id", "row", "piece"], hash_range(F.col("draw")), ["n_words"])
    here = (F.col("n_words") == F.col("length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    # The plan has a few rows for each length, whatever the number of documents.
    placed = ranked.join(F.broadcast(plan), here).withColumn("nth", F.col("rank") - F.col("first"))
    packed = placed.select(
        *("row", "doc_id", "piece", "start", "n_words"),
        (F.col("bin") + F.floor(F.col("nth") / F.col("each"))).alias("bin_id"),
        "capacity",
        F.col("used").alias("bin_words"),
        (F.col("offset") + F.pmod("nth", "each") * F.col("n_words")).alias("bin_offset"),
    )
    nothing = [F.lit(None).cast(t).alias(c) for c, t in packed.dtypes[5:]]
    packed = packed.join(pieces.where("n_words > 0").select("row", "piece", "text"), ["row", "piece"])
    columns = ["doc_id", "piece", "start", "n_words", "bin_id", "capacity", "bin_words", "bin_offset", "text"]
    return packed.select(columns).union(pieces.where("n_words = 0").select(*columns[:4], *nothing, "text"))
