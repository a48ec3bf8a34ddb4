"""Words, word hashes and shingles of whole Arrow batches, without a loop per word.

A word is a run of characters other than space and the control characters tab
to carriage return. Texts are handled as UTF-8 bytes: the separators are single
bytes, so cutting between bytes never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

#: Bytes of text handled at once; bounds the working memory of a task.
SLICE_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix64 generator)."""
    x = x + _MULTIPLIER
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[_SEPARATOR] = 0
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_PLACES = mix(np.arange(1000, 1000 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _MULTIPLIER, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``SLICE_BYTES``.

    Yields the first row's number, the UTF-8 bytes of the run and the offsets
    of its rows in them. NULL counts as the empty text.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield first, everything[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a slice, and where each row's words begin.

    The second array has one entry more than there are rows. ``lower`` treats
    the letters A to Z as a to z.
    """
    rows = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64)
    inside = ~_SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    place = np.arange(len(data)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(data)]))))
    # Separators have the value 0 and break no sum, so a word may be summed up to the next word's start.
    terms = _VALUES[lower][data] * _powers(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(terms, starts)), bounds


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Hash of every run of ``SHINGLE_WORDS`` words of one text, in text order.

    A shorter text has one shingle, its whole word sequence; a text without
    words has none.
    """
    n = len(hashes)
    if n < SHINGLE_WORDS:
        return mix(np.array([np.sum(hashes * _PLACES[:n]) + np.uint64(n)], np.uint64)) if n else hashes
    total = hashes[: n - SHINGLE_WORDS + 1] * _PLACES[0]
    for i in range(1, SHINGLE_WORDS):
        total = total + hashes[i : n - SHINGLE_WORDS + 1 + i] * _PLACES[i]
    return mix(total)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a column, letters in lower case."""
    for _, data, offsets in slices(texts):
        hashes, bounds = words(data, offsets)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(shingles(hashes[a:b]))


def with_length(documents: DataFrame) -> DataFrame:
    """Bring ``n_chars``, where there is one, in line with a changed ``text``."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
