"""Phrases whose words belong together, found by best-first growth.

A phrase of two to four words is rated at its weakest cut: how often the phrase
stands, against how often its two parts do. A longer phrase is never more
frequent than its beginning, so the counts of a beginning bound the rating of
all that grows from it. Phrases are grown from the highest bound down, until
each language's best ``TOP`` phrases, ties included, can't change any more.

Growth goes by length, so a few passes over the texts count all that is open.
What a pass counts is held to open phrases by filters of a fixed size; where a
filter lets others through, they are counted for nothing, and counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotope.llm.terms import Cutter, texts_between
from biotope.llm.tokens import mix
from biotope.session import stored

LONGEST = 4
#: A phrase must stand so often.
MIN_COUNT = 30
#: Phrases returned for each language.
TOP = 2000
#: A phrase is dropped if a longer one around it has this share of its count, in percent.
ABSORBED = 80
UNKNOWN = "und"
#: Word pairs grown at first for each language, by their bound; eight times as many each time that isn't enough.
FRONTIER = 5 * TOP
FRONTIER_GROWTH = 8

#: Words are cut at spaces and tabs; marks and line ends also end a phrase.
PHRASES = Cutter(" \t", ".,;:!?\n\v\f\r")
#: Phrases that a task counts before it passes the counts on.
BUFFER = 1 << 22
#: Bits of a filter, as a power of two.
FILTER_BITS = 27
#: Rated phrases of a language are cut into so many parts before they are ranked.
RANKING_GROUPS = 64

#: Odd factors that join the words of a phrase into one number.
_ODD = mix(np.arange(1, LONGEST + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = (3, 11, 19, 29)


def _keys(length: int) -> list[str]:
    return [f"w{i}" for i in range(1, length + 1)]


def _bit(words: Sequence[np.ndarray]) -> np.ndarray:
    """The bit of a filter that stands for a phrase of these words."""
    return reduce(xor, (w >> np.uint64(s) for w, s in zip(words, _SHIFTS))) & np.uint64((1 << FILTER_BITS) - 1)


def _bit_column(words: Sequence[str]) -> Column:
    """As ``_bit``, for columns."""
    mixed = reduce(lambda a, b: a.bitwiseXOR(b), (F.shiftrightunsigned(w, s) for w, s in zip(words, _SHIFTS)))
    return mixed.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))


class Filter:
    """A set of phrases in a bitmap of fixed size. It holds every phrase put in, and maybe others."""

    def __init__(self, phrases: DataFrame, words: Sequence[str]):
        # Spark numbers the bits of its bitmaps from 1.
        bit = phrases.select((_bit_column(words) + 1).alias("bit"))
        parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        self.bits = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
        for part, bits in parts.toLocalIterator():
            start = (part - 1) * len(bits)
            self.bits[start : start + len(bits)] = np.frombuffer(bits, np.uint8)

    def has(self, words: Sequence[np.ndarray]) -> np.ndarray:
        bit = _bit(words)
        return (self.bits[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _texts(documents: DataFrame) -> DataFrame:
    """Each text with a hash of its language, which becomes part of its words' hashes."""
    return documents.select(F.xxhash64(F.coalesce("lang", F.lit(UNKNOWN))).alias("language"), F.coalesce("text", F.lit("")).alias("text"))


def _hashed_words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, object]]:
    """The languages, word hashes and words of a batch; equal words of two languages differ."""
    languages = batch.column(0).to_numpy().view(np.uint64)
    for words in PHRASES.words(batch.column(1)):
        language = languages[words.first_row + words.rows]
        yield language, mix(words.hashes ^ language), words


class _Tally:
    """Counts rows of hashes in memory of fixed size."""

    def __init__(self, names: Sequence[str]):
        self.names = names
        self.parts: list[list[np.ndarray]] = []
        self.size = 0

    def add(self, columns: list[np.ndarray]) -> bool:
        """Take in rows; true when it is time to hand the counts on."""
        self.parts.append(columns)
        self.size += len(columns[0])
        return self.size >= BUFFER

    def take(self) -> pa.RecordBatch:
        columns = [np.concatenate([part[i] for part in self.parts] or [np.zeros(0, np.uint64)]) for i in range(len(self.names))]
        self.parts, self.size = [], 0
        _, first, counts = np.unique(reduce(np.add, (c * m for c, m in zip(columns, _ODD))), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([*(pa.array(c[first].view(np.int64)) for c in columns), pa.array(counts)], names=[*self.names, "f"])


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word stands: ``language``, ``w1`` and ``f``. The row whose
    ``w1`` is the language's own hash has the number of all its words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally(["language", "w1"])
        for batch in batches:
            for language, hashes, _ in _hashed_words(batch):
                if tally.add([np.concatenate([language, language]), np.concatenate([hashes, language])]):
                    yield tally.take()
        yield tally.take()

    counted = _texts(documents).mapInArrow(count, "language long, w1 long, f long")
    return counted.groupBy("language", "w1").agg(F.sum("f").alias("f"))


def count_phrases(documents: DataFrame, length: int, inner: Filter, grown: Filter | None = None, exact: Filter | None = None) -> DataFrame:
    """How often phrases of ``length`` words stand: ``w1``, ``w2``, ... and ``f``.

    Only those are counted whose words (from three words on: word pairs) are all
    in ``inner``, whose beginning or end is in ``grown``, and which are in
    ``exact`` themselves.
    """
    span = 1 if length == 2 else 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally(_keys(length))
        for batch in batches:
            for _, hashes, words in _hashed_words(batch):
                n = len(hashes) - length + 1
                if n < 1:
                    continue
                known = inner.has([hashes[i : len(hashes) - span + 1 + i] for i in range(span)])
                keep = words.pieces[:n] == words.pieces[length - 1 :]
                for i in range(length - span + 1):
                    keep &= known[i : i + n]
                at = np.flatnonzero(keep)
                columns = [hashes[at + i] for i in range(length)]
                if grown is not None:
                    open_ = grown.has(columns[:-1]) | grown.has(columns[1:])
                    columns = [c[open_] for c in columns]
                if exact is not None:
                    asked = exact.has(columns)
                    columns = [c[asked] for c in columns]
                if tally.add(columns):
                    yield tally.take()
        yield tally.take()

    keys = _keys(length)
    counted = _texts(documents).mapInArrow(count, ", ".join(f"{k} long" for k in keys) + ", f long")
    return counted.groupBy(*keys).agg(F.sum("f").alias("f"))


def word_texts(documents: DataFrame, words: DataFrame) -> DataFrame:
    """The text ``t`` of each word hash ``w`` in ``words``."""
    wanted = Filter(words, ["w"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for _, hashes, words in _hashed_words(batch):
                found, first = np.unique(hashes, return_index=True)
                new = wanted.has([found]) & ~np.isin(found, seen)
                if new.any():
                    seen = np.concatenate([seen, found[new]])
                    yield pa.RecordBatch.from_arrays([pa.array(found[new].view(np.int64)), pa.array(texts_between(words, first[new]))], names=["w", "t"])

    found = _texts(documents).mapInArrow(read, "w long, t string")
    return found.join(words, "w", "left_semi").groupBy("w").agg(F.min("t").alias("t"))


def _frequent(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("f") >= MIN_COUNT)


def _part(known: DataFrame, first: int, length: int, name: str) -> DataFrame:
    """The counts of known phrases as those of the words ``first`` and on of longer ones."""
    words = [F.col(f"w{i}").alias(f"w{first + i - 1}") for i in range(1, length + 1)]
    return known.select(*words, F.col("f").alias(name))


def rate(phrases: DataFrame, length: int, known: dict[int, DataFrame]) -> DataFrame:
    """Add ``language``, the parts ``l`` and ``r`` and the ``score`` of the weakest
    cut, and ``bound``, which no phrase that begins with this one can exceed.

    ``known`` has the counts of all parts by length.
    """
    cuts, bounds = [], []
    rated = phrases.join(known[1].select("language", "w1"), "w1")
    for k in range(1, length):
        rated = rated.join(_part(known[k], 1, k, f"l{k}"), _keys(length)[:k])
        rated = rated.join(_part(known[length - k], k + 1, length - k, f"r{k}"), _keys(length)[k:])
        score = F.expr(f"cast(f as decimal(25,0)) * 2000000 div (l{k} + r{k})")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        bounds.append(F.expr(f"cast(f as decimal(25,0)) * 2000000 div (l{k} + f)"))
    rated = rated.withColumns({"weakest": F.array_min(F.array(*cuts)), "bound": F.array_min(F.array(*bounds))})
    return rated.select("language", *_keys(length), "f", "weakest.score", "weakest.l", "weakest.r", "bound")


def _cutoffs(pairs: DataFrame, frontier: int) -> DataFrame:
    """Per language, the bound ``cutoff`` that about ``frontier`` word pairs reach; 0 if there are fewer."""
    steps = pairs.groupBy("language", F.floor(50 * F.log1p("bound")).alias("step")).agg(F.count(F.lit(1)).alias("n"), F.min("bound").alias("least"))
    above = Window.partitionBy("language").orderBy(F.desc("step"))
    reached = steps.withColumn("n", F.sum("n").over(above))
    return reached.groupBy("language").agg(F.coalesce(F.max(F.when(F.col("n") >= frontier, F.col("least"))), F.lit(0)).alias("cutoff"))


def _open(rated: DataFrame, cutoffs: DataFrame, value: str) -> DataFrame:
    return rated.join(cutoffs, "language").where(F.col(value) >= F.col("cutoff")).drop("cutoff")


def _unabsorbed(rated: DataFrame, length: int, longer: DataFrame) -> DataFrame:
    """Leave out phrases that nearly always stand inside one phrase of one word more.

    One of two words more stands inside such a phrase, which is at least as frequent.
    """
    keys = _keys(length)
    around = longer.select(*keys, "f").union(longer.select(*_keys(length + 1)[1:], "f")).groupBy(*keys).agg(F.max("f").alias("_around"))
    kept = rated.join(around, keys, "left").where(F.col("_around").isNull() | (100 * F.col("_around") < ABSORBED * F.col("f")))
    return kept.drop("_around")


def _best(phrases: DataFrame, top: int, place: Column, order: Sequence[Column]) -> DataFrame:
    """The rows whose ``place`` in their language is ``top`` or better, as ``rank``.

    Parts of a language are ranked first, so that no task sorts all of it."""
    part = F.pmod(F.xxhash64("w1", "w2", "w3", "w4"), F.lit(RANKING_GROUPS))
    for group in (["language", part], ["language"]):
        phrases = phrases.withColumn("rank", place.over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return phrases


def mine_collocations(documents: DataFrame, top: int = TOP, frontier: int = FRONTIER) -> DataFrame:
    """The ``top`` phrases of each language, exactly.

    Takes ``text`` and ``lang``; other columns are ignored. A NULL language
    counts as ``und``, a NULL text as empty, and a repeated row counts each time.
    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of its parts at the weakest cut, the number ``n`` of words in the
    language, and ``score``. Equal scores rank by ``a``, then by the phrase.
    ``frontier`` only sets how many word pairs are grown at first.
    """
    words = stored(_frequent(count_words(documents)), "words")
    pairs = _frequent(count_phrases(documents, 2, Filter(words, ["w1"])))
    pairs = stored(rate(pairs, 2, {1: words}), "word_pairs")
    frequent_pairs = Filter(pairs, _keys(2))
    waiting = pairs
    settled: list[DataFrame] = []
    while True:
        cutoffs = stored(_cutoffs(waiting, frontier), "cutoffs")
        if cutoffs.isEmpty():
            break
        found = stored(_grow(documents, words, pairs, frequent_pairs, cutoffs), "phrases")
        enough = found.groupBy("language").agg(F.count(F.lit(1)).alias("n"))
        done = stored(cutoffs.join(enough, "language", "left").where((F.col("cutoff") == 0) | (F.col("n") >= top)).select("language"), "settled")
        settled.append(found.join(done, "language", "left_semi"))
        waiting = waiting.join(done, "language", "left_anti")
        frontier *= FRONTIER_GROWTH
    found = reduce(DataFrame.union, settled) if settled else _wide(pairs, 2)
    # Ties at the last place are told apart by their text, so all of them are read.
    order = [F.desc("score"), F.desc("f")]
    found = stored(_best(found, top, F.rank(), order).drop("rank"), "best_phrases")
    used = found.select(F.explode(F.array(*_keys(LONGEST))).alias("w")).where("w is not null").distinct()
    texts = stored(word_texts(documents, used), "word_texts")
    for key in _keys(LONGEST):
        found = found.join(texts.select(F.col("w").alias(key), F.col("t").alias(f"t{key}")), key, "left")
    found = found.withColumn("phrase", F.concat_ws(" ", *[f"t{key}" for key in _keys(LONGEST)]))
    names = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")).distinct().withColumn("language", F.xxhash64("lang"))
    sizes = words.where("w1 = language").select("language", F.col("f").alias("n"))
    ranked = _best(found, top, F.row_number(), [*order, F.asc("phrase")]).join(names, "language").join(sizes, "language")
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")


def _wide(rated: DataFrame, length: int) -> DataFrame:
    """Rated phrases with the key columns of the longest ones."""
    keys = [F.col(k) if i < length else F.lit(None).cast("long").alias(k) for i, k in enumerate(_keys(LONGEST))]
    return rated.select("language", *keys, "f", "l", "r", "score")


def _grow(documents: DataFrame, words: DataFrame, pairs: DataFrame, frequent_pairs: Filter, cutoffs: DataFrame) -> DataFrame:
    """All phrases that reach their language's cutoff and are not absorbed."""
    open_pairs = _open(pairs, cutoffs, "bound")
    triples = stored(_frequent(count_phrases(documents, 3, frequent_pairs, Filter(open_pairs, _keys(2)))), "word_triples")
    rated_triples = stored(rate(triples, 3, {1: words, 2: pairs}), "rated_triples")
    open_triples = _open(rated_triples, cutoffs, "bound")
    longest = stored(_frequent(count_phrases(documents, 4, frequent_pairs, Filter(open_triples, _keys(3)))), "longest_phrases")
    grown = longest.join(open_triples.select(*_keys(3)), _keys(3), "left_semi")
    # The end of a phrase may have been left out so far, as no phrase of its own.
    ends = _part(grown, 0, 4, "f").select("w1", "w2", "w3").distinct()
    missing = stored(ends.join(triples, _keys(3), "left_anti"), "uncounted_triples")
    if not missing.isEmpty():
        more = _frequent(count_phrases(documents, 3, frequent_pairs, exact=Filter(missing, _keys(3))))
        triples = triples.union(stored(more.join(missing, _keys(3), "left_semi"), "word_triples"))
    rated_longest = rate(grown, 4, {1: words, 2: pairs, 3: triples})
    parts = [_unabsorbed(_open(pairs, cutoffs, "score"), 2, triples), _unabsorbed(_open(rated_triples, cutoffs, "score"), 3, longest), _open(rated_longest, cutoffs, "score")]
    return reduce(DataFrame.union, (_wide(part, length) for length, part in enumerate(parts, 2)))
