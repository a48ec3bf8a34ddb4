"""Order min-hash fingerprints of documents.

Plain min-hash compares which character sequences two texts have, whatever
their order. Order min-hash also sees rearranged text: each slot of the
fingerprint picks the ``PICKED`` smallest sequences by a hash of its own, puts
them back into text order and hashes them together. Repeated sequences are told
apart by their number of occurrence. The share of equal slots then falls with
the edit distance of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotope.llm.tokens import mix

#: Characters of a sequence; a power of two.
LENGTH = 16
PICKED = 2
SLOTS = 48
#: Hexadecimal digits that each slot has in a fingerprint.
DIGITS = 4
#: Hash values computed at once; bounds the memory for very long texts.
WORK = 1 << 20

_SEEDS = mix(np.arange(SLOTS, dtype=np.uint64))
_XOR = (_SEEDS >> np.uint64(32)).astype(np.uint32)[:, None]
_FACTOR = (_SEEDS.astype(np.uint32) | np.uint32(1))[:, None]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: str) -> str:
    """Fingerprint of a text; the empty text has the empty fingerprint.

    A text of up to ``LENGTH`` characters counts as one sequence.
    """
    if not text:
        return ""
    keys = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    width = 1
    while width < LENGTH and len(keys) > width:
        # Hash of twice the width from the hashes of both halves.
        keys = mix(keys[:-width] * _STEP + keys[width:])
        width *= 2
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    occurrence = np.arange(len(keys)) - np.repeat(heads, np.diff(np.append(heads, len(keys))))
    keys = mix(keys + occurrence.astype(np.uint64) * _STEP)

    short = (keys >> np.uint64(32)).astype(np.uint32)
    picked = np.empty((SLOTS, min(PICKED, len(keys))), np.int64)
    rows = max(1, WORK // len(keys))
    for a in range(0, SLOTS, rows):
        values = (short ^ _XOR[a : a + rows]) * _FACTOR[a : a + rows]
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        for i in range(picked.shape[1]):
            picked[a : a + rows, i] = least = values.argmin(axis=1)
            values[np.arange(len(values)), least] = np.iinfo(np.uint32).max
    in_order = np.take_along_axis(picked, np.argsort(order[picked], axis=1), axis=1)
    total = np.zeros(SLOTS, np.uint64)
    for i in range(in_order.shape[1]):
        total = mix(total * _STEP + keys[in_order[:, i]])
    return "".join(f"{x:0{DIGITS}x}" for x in (total >> np.uint64(64 - 4 * DIGITS)).tolist())


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``columns`` gives the new name for each text column; the others stay. NULL
    counts as the empty text. Texts that a batch holds several times, in any of
    the columns, are worked on once.
    """
    places = {df.columns.index(c): new for c, new in columns.items()}
    names = [places.get(i, c) for i, c in enumerate(df.columns)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, str] = {}
            out = list(batch.columns)
            for i in places:
                texts = [t or "" for t in batch.column(i).to_pylist()]
                for t in texts:
                    if t not in known:
                        known[t] = fingerprint(t)
                out[i] = pa.array([known[t] for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays(out, names=names)

    kinds = ["string" if i in places else df.schema[c].dataType.simpleString() for i, c in enumerate(df.columns)]
    return df.mapInArrow(work, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots of two fingerprints, 0 to 1; two empty ones are alike."""
    slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    equal = F.filter(slots, lambda i: a.substr(i * DIGITS + 1, F.lit(DIGITS)) == b.substr(i * DIGITS + 1, F.lit(DIGITS)))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.size(equal) / SLOTS)


def compare_versions(versions: DataFrame, others: Sequence[str]) -> DataFrame:
    """Fingerprint ``text`` and compare it with other texts of the same row.

    For each column ``x`` of ``others`` the result has ``x_fingerprint`` and
    ``near_x``; ``text`` becomes ``fingerprint``. Other columns stay.
    """
    out = add_fingerprints(versions, {"text": "fingerprint"} | {x: f"{x}_fingerprint" for x in others})
    return out.withColumns({f"near_{x}": likeness(F.col("fingerprint"), F.col(f"{x}_fingerprint")) for x in others})
