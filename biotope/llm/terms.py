"""Words of whole Arrow batches as 64-bit hashes, for any set of separators.

Texts are handled as UTF-8 bytes. Every separator is one ASCII character, so
cutting between bytes never splits a character, and only the letters A to Z are
taken as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from biotope.llm.tokens import mix, slices

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a run of rows, in text order."""

    first_row: int
    #: Hash of each word.
    hashes: np.ndarray
    #: Row of each word, counted from ``first_row``.
    rows: np.ndarray
    #: Words with the same number lie in one piece of one row.
    pieces: np.ndarray
    #: First byte of each word and the byte after its last, in ``data``.
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    #: Number of rows in the run.
    n_rows: int


class Cutter:
    """Cuts texts at ``gaps``; ``breaks`` are separators that end a piece too.

    With ``stem``, words that agree in so many first bytes have the same hash.
    """

    def __init__(self, gaps: str, breaks: str = "", stem: int | None = None):
        self._stem = stem
        self._break = np.zeros(256, bool)
        self._break[[ord(c) for c in breaks]] = True
        self._outside = self._break.copy()
        self._outside[[ord(c) for c in gaps]] = True
        self._values = mix(np.arange(1, 257, dtype=np.uint64))
        self._values[65:91] = self._values[97:123]
        self._values[self._outside] = 0

    def words(self, texts: pa.Array) -> Iterator[Words]:
        """The words of a column of texts, about a megabyte of text at a time; NULL has none."""
        for first, data, offsets in slices(texts):
            yield self._cut(first, data, offsets)

    def _cut(self, first: int, data: np.ndarray, offsets: np.ndarray) -> Words:
        inside = ~self._outside[data]
        row_heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[row_heads] = inside[row_heads]
        starts = np.flatnonzero(begins)
        none = np.zeros(0, np.int64)
        if not len(starts):
            return Words(first, none.astype(np.uint64), none, none, none, none, data, len(offsets) - 1)
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        closes[offsets[1:][offsets[:-1] < offsets[1:]] - 1] |= inside[offsets[1:][offsets[:-1] < offsets[1:]] - 1]
        ends = np.flatnonzero(closes) + 1
        place = np.arange(len(data)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(data)]))))
        powers = np.full(int((ends - starts).max()) + 1, _FACTOR, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        if self._stem:
            powers[self._stem :] = 0
        # Separators have the value 0, so a word may be summed up to the next word's start.
        terms = self._values[data] * powers[np.minimum(place, len(powers) - 1)]
        rows = np.searchsorted(offsets, starts, "right") - 1
        pieces = np.cumsum(self._break[data])[starts] + rows
        return Words(first, mix(np.add.reduceat(terms, starts)), rows, pieces, starts, ends, data, len(offsets) - 1)


#: Cuts texts into runs of ASCII letters and digits and of all characters beyond ASCII.
TERM_GAPS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
TERMS = Cutter(TERM_GAPS)


class Vocabulary:
    """A fixed set of word hashes, numbered in their order."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self._class(self.hashes)] = True

    @staticmethod
    def _class(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(44)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.hashes)

    def count(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's known words: the row, the word's number and how often it stands there, in this order."""
        if not len(self.hashes):
            return (np.zeros(0, np.int64),) * 3
        known = np.flatnonzero(self._maybe[self._class(words.hashes)])
        place = np.minimum(np.searchsorted(self.hashes, words.hashes[known]), len(self) - 1)
        hit = self.hashes[place] == words.hashes[known]
        pairs, counts = np.unique(words.rows[known[hit]] * len(self) + place[hit], return_counts=True)
        return pairs // len(self), pairs % len(self), counts


def texts_between(words: Words, at: np.ndarray) -> list[str]:
    """The words numbered ``at`` as text, A to Z in lower case."""
    lower = words.data.copy()
    capital = (lower >= 65) & (lower <= 90)
    lower[capital] += 32
    data = lower.tobytes()
    return [data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
