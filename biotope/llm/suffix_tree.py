"""Score texts with a probabilistic suffix tree learned from the corpus.

The tree predicts each word of a text, and the text's end, from the words before
it. Contexts vary in length: the word before comes first, and where that word is
common also the word before it, and so on. A context is kept if what follows it
diverges enough from what follows its own shorter ending; its predictions are
smoothed with those of that ending, down to plain word frequencies. What counts
as enough are numbers of words and bits, not shares of the corpus, so a larger
corpus teaches more contexts.

The probability of a word in its longest kept context is its plain frequency
times one factor for each context on the way. All factors stand in one table
under the hash of their words, so scoring is a lookup and a sum. What occurs most
is looked up in every task, all else by a join; the size of the tree doesn't matter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotope.llm.tokens import mix, slices, words
from biotope.session import passing_tables, stored

#: Longest context in words.
DEPTH = 3
#: Share of all words from which a word is common, so that contexts grow beyond it.
COMMON = 1e-3
#: Times that a word has to follow a context to be predicted by it.
LEAST_TIMES = 3
#: Occurrences taken from each prediction and given to the shorter context's.
DISCOUNT = 0.75
#: Bits by which a context has to shorten the training texts, about what it takes to describe it.
LEAST_GAIN = 50.0
#: Share of all words from which every task looks an entry up by itself; at most 1 / FREQUENT for each length.
FREQUENT = 2e-7
#: Bits of the filter that tells which hashes can't be in the table. A fuller filter only costs needless lookups.
FILTER_BITS = 1 << 27
#: Ranges that the short hashes of runs are cut into.
RANGES = 1024
#: Distinct contexts that a task counts before it passes them on.
LARGEST = 400_000
#: Shares of the runs that are counted one after the other, so that only one's shuffle files are on disk.
RUN_SHARES = 2
#: Shares of the documents that are scored one after the other, for the same reason.
DOCUMENT_SHARES = 3

#: Stands for the end of a text.
END = mix(np.array([0xE2D], np.uint64))[0]
_PLACE = np.uint64(0xD6E8FEB86659FD93)

# The steps of learning shuffle several times the corpus together, so each one's files go when it is done.
_stored = partial(stored, free_shuffles=True)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and the end of each text of a slice, and where each text begins."""
    hashes, bounds = words(data, offsets)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def _joined(context: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """Hash of a run of words from those of the run without its last and without its first word."""
    return mix(context * _PLACE + ending)


def _runs(tokens: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length of context: the places of the words that have one, and the
    hashes of the context and of the run that ends there without its first word."""
    inner = np.ones(len(tokens), bool)
    inner[bounds[:-1]] = False
    is_common = common[np.searchsorted(common[:-1], tokens)] == tokens if len(common) else np.zeros(len(tokens), bool)
    run, at = tokens, np.flatnonzero(inner)
    for _ in range(DEPTH):
        context, ending = run[at - 1], run[at]
        yield at, context, ending
        run = np.zeros(len(tokens), np.uint64)
        run[at] = _joined(context, ending)
        has_run = np.zeros(len(tokens), bool)
        has_run[at] = True
        at = at[has_run[at - 1] & is_common[at - 1]]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in slices(batch.column(0)):
            keys, times = np.unique(_tokens(data, offsets)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], names=["key", "n"])


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper 32 bits, which tell most hashes apart and take far less room."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _run_hashes(common: np.ndarray):
    """Pass on the short hashes of all runs of words, for :func:`_filter`."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                parts += [_short(_joined(context, ending)) for _, context, ending in _runs(*_tokens(data, offsets), common)]
                if sum(map(len, parts)) > 8 * LARGEST:
                    yield _in_ranges(parts, LEAST_TIMES)
                    parts = []
        if parts:
            yield _in_ranges(parts, LEAST_TIMES)

    return collect


def _key_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the short hashes of the first column, for :func:`_filter`."""
    parts: list[np.ndarray] = []
    for batch in batches:
        parts.append(_short(batch.column(0).to_numpy().view(np.uint64)))
        if sum(map(len, parts)) > 8 * LARGEST:
            yield _in_ranges(parts, 1)
            parts = []
    if parts:
        yield _in_ranges(parts, 1)


def _in_ranges(parts: list[np.ndarray], most: int) -> pa.RecordBatch:
    """Short hashes, each at most ``most`` times, with one row for each range of them.

    A row has the lower halves of its hashes in order, and how many of them have each
    upper half. That takes about two bytes a hash.
    """
    keys = np.sort(np.concatenate(parts))
    needed = np.ones(len(keys), bool)
    needed[most:] = keys[most:] != keys[:-most]
    keys = keys[needed]
    sizes = np.bincount(keys >> 16, minlength=1 << 16).astype(np.uint32).reshape(RANGES, -1)
    columns = [_binaries(sizes, np.full(RANGES, sizes.shape[1])), _binaries(keys.astype(np.uint16), sizes.sum(axis=1))]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(RANGES, dtype=np.int32)), *columns], names=["range", "sizes", "lower"])


def _binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut after each of these numbers of values."""
    ends = np.concatenate(([0], np.cumsum(lengths) * values.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _filter(rows: DataFrame, collect, least: int) -> np.ndarray:
    """A bit for each value of the first bits of those hashes that ``collect`` finds ``least`` times in ``rows``."""

    def bits_of(rows: pa.Table) -> pa.Table:
        parts = []
        for sizes, lower in zip(rows["sizes"].to_pylist(), rows["lower"].to_pylist()):
            sizes = np.frombuffer(sizes, np.uint32)
            parts.append(np.repeat(np.arange(len(sizes), dtype=np.uint32) << np.uint32(16), sizes) | np.frombuffer(lower, np.uint16))
        keys = np.sort(np.concatenate(parts))
        last = keys[least - 1 :]
        bits = np.zeros(FILTER_BITS // RANGES, bool)
        bits[last[last == keys[: len(last)]] // np.uint32((1 << 32) // FILTER_BITS)] = True
        return pa.table({"range": rows["range"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    ranges = rows.mapInArrow(collect, "range int, sizes binary, lower binary").groupBy("range")
    found = _stored(ranges.applyInArrow(bits_of, "range int, bits binary"), "hash_filter").toArrow()
    out = np.zeros((RANGES, FILTER_BITS // 8 // RANGES), np.uint8)
    for i, bits in zip(found["range"].to_pylist(), found["bits"].to_pylist()):
        out[i] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter doesn't rule out."""
    bit = hashes // np.uint64((1 << 64) // FILTER_BITS)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1) == 1


def _context_counter(common: np.ndarray, repeated: Broadcast, share: int):
    """Count what follows each context, summed up within a task in bounded memory.

    Takes the runs of one of ``RUN_SHARES`` shares by their hash. Runs that the
    filter ``repeated`` rules out are too rare to matter.
    """
    shares = np.uint64(RUN_SHARES)

    def merged(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts, axis=1)
        keys = _joined(rows[1], rows[2])
        order = np.argsort(keys)
        keys = keys[order]
        heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        return np.vstack([rows[:3, order[heads]], np.add.reduceat(rows[3][order], heads)])

    def batch_of(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(r.view(np.int64)) for r in rows], names=["length", "context", "ending", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                for i, (at, context, ending) in enumerate(_runs(*_tokens(data, offsets), common)):
                    run = _joined(context, ending)
                    kept = _may_hold(repeated.value, run) & (run % shares == share)
                    at, context, ending = at[kept], context[kept], ending[kept]
                    if len(at):
                        one = np.ones(len(at), np.uint64)
                        parts.append(np.vstack([one * np.uint64(i + 1), context, ending, one]))
                        size += len(at)
                if size > 2 * LARGEST:
                    parts = [merged(parts)]
                    size = parts[0].shape[1]
                    if size > LARGEST:
                        yield batch_of(parts[0])
                        parts, size = [], 0
        if parts:
            yield batch_of(merged(parts))

    return count


def _with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        context, ending = (batch.column(i).to_numpy().view(np.uint64) for i in (1, 2))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_joined(context, ending).view(np.int64))], names=[*batch.schema.names, "key"])


def _common(vocabulary: DataFrame, tokens: int) -> np.ndarray:
    """The common words in order."""
    return np.sort(vocabulary.where(F.col("n") >= COMMON * tokens).select("key").toArrow()["key"].to_numpy().view(np.uint64))


def learn_contexts(
    training: DataFrame, vocabulary: DataFrame, tokens: int, types: int, store: Callable[[DataFrame, str], DataFrame] = _stored
) -> DataFrame:
    """Factors of all kept contexts: ``key``, ``n`` (occurrences) and ``factor`` (log10).

    ``training`` has the column ``text``; ``vocabulary`` the number ``n`` of
    each word ``key`` in it, ``tokens`` in all and ``types`` different ones. A key
    can have two rows: as a prediction, and as the context of the next word.
    ``store`` keeps the tables that the result is read from.
    """
    # At most 1 / COMMON words.
    common = _common(vocabulary, tokens)
    repeated = training.sparkSession.sparkContext.broadcast(_filter(training, _run_hashes(common), LEAST_TIMES))
    schema = "length long, context long, ending long, n long"
    with passing_tables(training.sparkSession) as pass_on:
        shares = []
        for share in range(RUN_SHARES):
            counts = training.mapInArrow(_context_counter(common, repeated, share), schema)
            counts = counts.groupBy("length", "context", "ending").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TIMES)
            shares.append(pass_on(counts.mapInArrow(_with_key, f"{schema}, key long"), "context_counts"))
        repeated.destroy()
        runs = reduce(DataFrame.union, shares)

        shorter = vocabulary.select("key", "n", ((F.col("n") + 1) / (tokens + types + 1)).alias("chance"))
        factors = []
        for length in range(1, DEPTH + 1):
            # Whatever follows a context often enough also follows its ending as often, so both joins find every row.
            known = runs.where(F.col("length") == length).drop("length")
            known = known.join(shorter.select(F.col("key").alias("ending"), F.col("chance").alias("before")), "ending")
            known = known.join(shorter.select(F.col("key").alias("context"), F.col("n").alias("times")), "context")
            known = pass_on(known.withColumn("own", (F.col("n") - DISCOUNT) / F.col("times")), "predictions")
            contexts = known.groupBy("context").agg(
                F.first("times").alias("all"),
                (1 - F.sum("own")).alias("rest"),
                F.sum(F.col("n") * F.log2(F.col("own") / F.col("before"))).alias("gain"),
                F.sum("n").alias("predicted"),
            )
            contexts = contexts.where(F.col("gain") + (F.col("all") - F.col("predicted")) * F.log2("rest") >= LEAST_GAIN)
            contexts = store(contexts.select("context", "all", "rest"), "kept_contexts")
            known = known.join(contexts.select("context", "rest"), "context", "left")
            chance = F.coalesce(F.col("own") + F.col("rest") * F.col("before"), F.col("before"))
            shorter = store(known.select("key", "n", "before", "rest", chance.alias("chance")), "context_chances")
            factors.append(contexts.select(F.col("context").alias("key"), F.col("all").alias("n"), F.log10("rest").alias("factor")))
            kept = shorter.where("rest is not null")
            factors.append(kept.select("key", "n", F.log10(F.col("chance") / (F.col("rest") * F.col("before"))).alias("factor")))
    return reduce(DataFrame.union, factors)


def _times_by_row(rows: np.ndarray, hashes: np.ndarray, n: int) -> pa.Array:
    """For each of ``n`` rows its different hashes, and how many times it has each."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    heads = np.flatnonzero(new)
    times = np.diff(np.append(heads, len(rows))).astype(np.int32)
    ends = np.concatenate(([0], np.cumsum(np.bincount(rows[heads], minlength=n)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(hashes[heads]), pa.array(times)], ["key", "times"]))


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score all documents with models learned from those not ``held_out``.

    Takes ``doc_id`` and ``text``; NULL counts as the empty text. Tokens are the
    words of a text, A to Z as a to z, and its end. Returns per input row
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the training
    texts have), ``train_tokens``, ``base_score`` (log10 probability under
    add-one smoothed token frequencies) and ``score`` (under the suffix tree).
    Without training texts both scores are 0.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out")).select("text")
    vocabulary = _stored(training.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "vocabulary")
    size = vocabulary.agg(F.count("n").alias("types"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    unit = math.log10(size.tokens + size.types + 1)

    with passing_tables(docs.sparkSession) as store:
        factors = learn_contexts(training, vocabulary, size.tokens, size.types, store)
        plain = vocabulary.select("key", "n", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("plain"), F.lit(0.0).alias("factor"))
        table = plain.union(factors.select("key", "n", F.lit(0), F.lit(0.0), "factor")).groupBy("key")
        table = table.agg(F.max("n").alias("n"), F.max("known").alias("known"), F.sum("plain").alias("plain"), F.sum("factor").alias("factor"))
        table = _stored(table, "suffix_tree")

    is_frequent = F.col("n") >= FREQUENT * size.tokens
    top = table.where(is_frequent).select("key", "known", "plain", "factor").toArrow().sort_by("key")
    keys = np.append(top["key"].to_numpy(), np.iinfo(np.int64).max)
    values = np.vstack([np.append(top[name].to_numpy().astype(np.float32), 0) for name in ("known", "plain", "factor")])
    others = table.where(~is_frequent)
    possible = _filter(others.select("key"), _key_hashes, 1)
    lookups = docs.sparkSession.sparkContext.broadcast((keys, values, possible, _common(vocabulary, size.tokens)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, possible, common = lookups.value
        for batch in batches:
            first = 0
            for _, data, offsets in slices(batch.column(1)):
                tokens, bounds = _tokens(data, offsets)
                n = len(offsets) - 1
                row = np.repeat(np.arange(n), np.diff(bounds))
                runs = [(row, tokens)] + [(row[at], _joined(context, ending)) for at, context, ending in _runs(tokens, bounds, common)]
                rows, hashes = (np.concatenate(x) for x in zip(*runs))
                may_be_rare = _may_hold(possible, hashes)
                hashes = hashes.view(np.int64)
                # Searching in order stays within the processor's cache.
                order = np.argsort(hashes)
                place = np.empty(len(hashes), np.int64)
                place[order] = np.searchsorted(keys[:-1], hashes[order])
                found = keys[place] == hashes
                known, base, factor = (np.bincount(rows[found], v[place[found]], n) for v in values)
                open_ = ~found & may_be_rare
                rare = _times_by_row(rows[open_], hashes[open_], n)
                n_tokens = np.diff(bounds)
                columns = [n_tokens, known.astype(np.int64), base - unit * n_tokens, factor]
                own = [batch.column(0).slice(first, n), batch.column(2).slice(first, n)]
                names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "factor", "rare"]
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, columns), rare], names=names)
                first += n

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, factor double, rare array<struct<key: long, times: int>>"
    shares = []
    for share in range(DOCUMENT_SHARES):
        with passing_tables(docs.sparkSession) as store:
            own = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(DOCUMENT_SHARES)) == share)
            scored = store(own.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored_documents")
            rare = scored.select("row", F.inline("rare")).join(others, "key").groupBy("row")
            rare = rare.agg(*(F.sum(F.col(name) * F.col("times")).alias(f"rare_{name}") for name in ("known", "plain", "factor")))
            base = F.col("base_score") + F.coalesce("rare_plain", F.lit(0.0))
            scores = scored.join(rare, "row", "left").select(
                *("doc_id", "held_out", "n_tokens"),
                (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                F.lit(size.tokens).cast("long").alias("train_tokens"),
                base.alias("base_score"),
                (base + F.col("factor") + F.coalesce("rare_factor", F.lit(0.0))).alias("score"),
            )
            shares.append(_stored(scores, "text_scores"))
    lookups.destroy()
    return reduce(DataFrame.union, shares)
