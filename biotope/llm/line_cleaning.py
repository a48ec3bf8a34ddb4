"""Line-first cleaning: judge every line, drop the bad ones, then judge what is left.

Web text mixes prose with menus, symbol noise and notices, often within one
page. Rules for whole documents either let these pass or throw good prose away
with them. So each line is checked first, failing lines go, and a document is
rejected only when too little of it remains or when it is too short or repeats
itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.llm.tokens import SHINGLE_WORDS, shingles, slices, with_length, words

SYMBOLS = "#*$%&|<>"
#: Characters that separate the entries of a menu or breadcrumb line.
SEPARATORS = "|»›•·→"
#: The end of a sentence or clause, before closing quotes and brackets.
SENTENCE_END = re.compile(
    r"[.!?…:;]+[\"'”’»)\]]*(?:\s|$)|[。！？｡．]"
    # Greek, Armenian, Hebrew, Arabic and Urdu, Syriac, the scripts of India, Tibetan, Burmese, Ethiopic, Khmer, Mongolian, Ol Chiki, Meetei.
    r"|[\u037E\u0589\u055C\u055E\u05C3\u061B\u061D-\u061F\u06D4\u0700-\u0702\u0964\u0965\u0DF4\u0F0D-\u0F12\u104A\u104B"
    r"\u1362\u1367\u1368\u17D4\u17D5\u1803\u1809\u1C7E\u1C7F\uABEB]"
)
#: Letters of Thai, Lao, Tai Le, New Tai Lue and Tai Viet, which mark no sentence ends.
UNMARKED = re.compile(r"[\u0E01-\u0E4E\u0E81-\u0EDF\u1950-\u19DF\uAA80-\uAADF]")
#: Phrases of notices that sites put on their pages.
BOILERPLATE = re.compile(
    r"\b(?:all rights reserved|accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)"
    r"|enable javascript|subscribe to our newsletter|sign up|log in|share on|read more|click here)\b",
    re.I,
)

#: Symbols per word from which a line is noise, separators per word from which it is a menu.
MAX_SYMBOLS = 0.3
MAX_SEPARATORS = 0.2
#: Share of words equal to the word before them from which a line only stutters.
MAX_STUTTER = 0.3
#: Words from which a line must hold the end of a sentence, and must not be all in capitals.
SENTENCE_WORDS = 8
SHOUT_WORDS = 5
#: Words up to which a line with a boilerplate phrase is a notice, not prose about one.
NOTICE_WORDS = 25
#: Share of a document's text that has to survive.
MIN_LEFT = 0.5
MIN_WORDS = 10
#: Percent of a document's words that may lie in repeated five-word windows.
MAX_REPEATED = 20

_SYMBOL_BYTES = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_SEPARATOR_BYTES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Longer lines are whole paragraphs and not wrapped.
MAX_WIDTH = 120
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_removed_lines long, share_left double, clean_text string"
)


def ended_sentences(lines: list[str]) -> list[bool]:
    """Which lines belong to a sentence that ends on them or, in text wrapped at a
    fixed width, on a later line.

    A line runs on where the next one's first word didn't fit on it any more.
    """
    ended = [False] * len(lines)
    start = 0
    while start < len(lines):
        stop = start
        while stop < len(lines) and not lines[stop].isspace() and lines[stop]:
            stop += 1
        width = max(map(len, lines[start:stop]), default=0)
        runs_on = False
        for i in range(stop - 1, start - 1, -1):
            ended[i] = SENTENCE_END.search(lines[i]) is not None or runs_on and ended[i + 1]
            if i > start and width <= MAX_WIDTH:
                runs_on = len(lines[i - 1].rstrip()) + 1 + len(lines[i].split(maxsplit=1)[0]) > width
        start = stop + 1
    return ended


def line_fault(line: str, ended: bool = False) -> str | None:
    """Why a line is not prose, or None: ``symbols``, ``navigation``, ``capitals``,
    ``boilerplate``, ``stutter`` or, unless its sentence has ``ended``, ``punctuation``."""
    own = line.split()
    n = len(own)
    if not n:
        return None
    if sum(map(line.count, SEPARATORS)) >= max(1, MAX_SEPARATORS * n):
        return "navigation"
    if sum(map(line.count, SYMBOLS)) >= max(2, MAX_SYMBOLS * n):
        return "symbols"
    if n >= SHOUT_WORDS and line.isupper():
        return "capitals"
    if n <= NOTICE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    if n >= SENTENCE_WORDS and sum(map(str.__eq__, own, own[1:])) >= MAX_STUTTER * n:
        return "stutter"
    if n >= SENTENCE_WORDS and not ended and not SENTENCE_END.search(line) and 2 * len(UNMARKED.findall(line)) < len("".join(own)):
        return "punctuation"
    return None


def clean_lines(text: str) -> tuple[str, int, int, float]:
    """The text without failing and repeated lines, the number of lines that
    repeat an earlier one, the number removed, and the share of characters left."""
    seen: set[str] = set()
    good, repeats, removed, lost, total = [], 0, 0, 0, 0
    lines = text.split("\n")
    for line, ended in zip(lines, ended_sentences(lines)):
        if line.strip(" \t\r\v\f"):
            total += len(line)
            again = line in seen
            repeats += again
            seen.add(line)
            if again or line_fault(line, ended):
                removed += 1
                lost += len(line)
                continue
        good.append(line)
    return "\n".join(good), repeats, removed, 1 - lost / total if total else 0.0


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a five-word window which occurs at least twice."""
    if len(hashes) <= SHINGLE_WORDS:
        return 0
    _, which, times = np.unique(shingles(hashes), return_inverse=True, return_counts=True)
    again = times[which] > 1
    if not again.any():
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[:-SHINGLE_WORDS] += again
    edges[SHINGLE_WORDS:] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


def verdicts(texts: pa.Array) -> Iterator[tuple]:
    """The columns of ``SCHEMA`` after ``doc_id`` for each text of a column."""
    column = texts.to_pylist()
    for first, data, offsets in slices(texts):
        hashes, bounds = words(data, offsets, lower=False)
        symbols = np.concatenate(([0], np.cumsum(_SYMBOL_BYTES[data])))[offsets]
        # Every character has one byte that doesn't continue another.
        letters = np.concatenate(([0], np.cumsum(((data & 0xC0) != 0x80) & ~_SEPARATOR_BYTES[data])))[offsets]
        for i in range(len(offsets) - 1):
            own = hashes[bounds[i] : bounds[i + 1]]
            n, repeated = len(own), repeated_words(own)
            clean, repeats, removed, left = clean_lines(column[first + i] or "")
            failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED * n
            counts = (n, int(letters[i + 1] - letters[i]), int(symbols[i + 1] - symbols[i]), repeats, repeated)
            yield (*counts, failed, not failed and left >= MIN_LEFT, removed, left, clean)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64(), pa.float64(), pa.string()]
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    for batch in batches:
        columns = list(zip(*verdicts(batch.column(1)))) or [()] * len(types)
        arrays = [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def judge_lines(documents: DataFrame) -> DataFrame:
    """Judge each document line by line.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns per input
    row its counts (``n_words``, ``word_chars`` in words, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``), ``base_failed`` (under ten words, or
    over a fifth of them repeated), ``kept``, ``n_removed_lines``,
    ``share_left`` (of the characters of non-blank lines) and ``clean_text``.
    NULL counts as the empty text, which is rejected.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_judge, SCHEMA)


def line_quality(documents: DataFrame) -> DataFrame:
    """The verdict on every document, without the cleaned text."""
    return judge_lines(documents).drop("clean_text")


def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that are kept, without their bad lines.

    All columns stay as they are but ``text``, and ``n_chars`` where there is one.
    """
    at = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = list(verdicts(batch.column(at)))
            columns = list(batch.columns)
            columns[at] = pa.array([v[-1] for v in judged], batch.schema.field(at).type)
            out = pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
            yield out.filter(pa.array([v[6] for v in judged], pa.bool_()))

    return with_length(documents.mapInArrow(clean, documents.schema))
