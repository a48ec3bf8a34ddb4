"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every document is the set of its distinct five-word shingles. Two documents are
linked when their sets share at least three quarters of their union. The join
is size-aware:

* Documents with equal sets become one representative before anything else.
* Each set shows its ``SKETCH`` smallest shingles (by hash, so a random sample
  that is the same for all documents; a small set shows all of them).
* **Small sets** are matched by enumerated subsets: shingles are ordered from
  rare to frequent, and every pair out of the first ``n/4 + 2`` is a key. Two
  linked sets always share such a pair.
* **Large sets** are matched by scanning inverted lists, one per shingle. A
  list of over ``LONG_LIST`` members, say of a licence text that many documents
  quote, is scanned only for sets that consist of such frequent shingles to a
  good part; all others meet on a rarer shingle.
* The size that separates small from large is the one with the least total
  cost, counted over all documents.

Candidates are then compared exactly on their whole texts, in blocks of bounded
size. Long lists come first, as most sets of a large group of near copies find
each other on their first list. Sets known to be connected are never compared
again, and others only if their sketches share enough. For sets up to the boundary no link can be missed. Above it a pair right
at the threshold goes unseen with a chance of about 1 in 10 million, because
its sketches share nothing usable; more similar pairs are safer still.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotope.llm.components import connected_components
from biotope.llm.tokens import mix, shingle_sets
from biotope.session import stored

#: Shingles that a set shows to others.
SKETCH = 48
#: Of these, the ones by which sets of frequent shingles look for each other.
FREQUENT_SKETCH = 12
#: Members of a list from which its shingle counts as frequent.
LONG_LIST = 16
#: Share of frequent shingles in a sketch from which long lists are scanned too.
FREQUENT_SHARE = 0.3
#: Share of two sketches that linked sets have in common. The smallest common
#: part of full sketches, 19 of 48, is missed about once in 20 million links.
COMMON_SHARE = 0.39
#: Members of a list compared in one block, and their shingles in all.
BLOCK = 2048
BLOCK_SHINGLES = 4_000_000
#: What names a block.
NAME = ["kind", "key", "i", "j"]
#: Size of the broadcast filter that keeps unneeded texts out of the shuffle.
SLOTS = 1 << 20


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, first, second, shown = [], [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            first.append(np.sum(s, dtype=np.uint64))
            second.append(np.sum(mix(s), dtype=np.uint64))
            shown.append(s[:SKETCH].view(np.int64))
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in shown]))).astype(np.int32)
        values = np.concatenate(shown) if shown else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(first, np.uint64).view(np.int64)),
                pa.array(np.array(second, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
        )


def _blocks(batches: Iterator[pa.RecordBatch], members: Callable[[pa.RecordBatch], Iterable[tuple]]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Name and members of one block after another; rows come sorted by block."""
    now, inside = None, []
    for batch in batches:
        names = zip(*(batch.column(i).to_pylist() for i in range(len(NAME))))
        for name, member in zip(names, members(batch)):
            if name != now:
                if len(inside) > 1:
                    yield now, inside
                now, inside = name, []
            inside.append(member)
    if len(inside) > 1:
        yield now, inside


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets share, by a matrix product over the
    elements that several sets have."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = copies[column] > 1
    owners, column = owners[common], column[common]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for left in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (left, left + width))
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - left)), np.float32)
        part[owners[a:b], column[a:b] - left] = 1
        shared += part @ part.T
    return shared


def links_within(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the sets of a block as all its links do."""
    sizes = np.array([len(s) for s in sets])
    shared = _shared_counts(sets)
    root = np.arange(len(sets))
    out = []
    for i in range(len(sets)):
        linked = 175 * shared[i, :i] >= 75 * (sizes[i] + sizes[:i])
        for r in np.unique(root[:i][linked]):
            if r != root[i]:
                out.append((int(ids[i]), int(ids[r])))
                root[root == r] = root[i]
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: list[tuple[int, int]] = []
    for _, inside in _blocks(batches, lambda batch: zip(batch.column(4).to_pylist(), shingle_sets(batch.column(5)))):
        ids, sets = zip(*inside)
        found += links_within(np.array(ids), list(sets))
        if len(found) > 10_000:
            yield _links(found)
            found = []
    yield _links(found)


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _sketch_members(batch: pa.RecordBatch) -> Iterator[tuple]:
    sketches = batch.column(7)
    ends = np.cumsum(sketches.value_lengths().to_numpy())
    return zip(*(batch.column(i).to_pylist() for i in (4, 5, 6)), np.split(sketches.flatten().to_numpy(), ends[:-1]))


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each block that may be linked to one of another component."""
    for name, inside in _blocks(batches, _sketch_members):
        ids, components, sizes, sketches = zip(*inside)
        component, n = np.array(components), np.array(sizes)
        least, most = np.minimum.outer(n, n), np.maximum.outer(n, n)
        fits = (_shared_counts(list(sketches)) >= COMMON_SHARE * np.minimum(least, SKETCH)) & (4 * least >= 3 * most)
        left = np.array(ids)[(fits & (component[:, None] != component)).any(axis=1)]
        types = (pa.int32(), pa.int64(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([*(pa.array([x] * len(left), t) for x, t in zip(name, types)), pa.array(left, pa.int64())], names=[*NAME, "doc_id"])


def best_boundary(costs: dict[int, tuple[int, int]]) -> int:
    """Largest size handled by subsets, for the least total cost.

    ``costs`` gives for each set size the cost of scanning its lists and of
    enumerating its subsets. Sets a little below the boundary are scanned as
    well, to meet the large sets.
    """
    def total(limit: int) -> int:
        return sum((subsets if n <= limit else 0) + (scan if 4 * n > 3 * limit else 0) for n, (scan, subsets) in costs.items())

    return min(range(SKETCH + 1), key=lambda limit: (total(limit), limit))


def _similar_size(a: Column, b: Column) -> Column:
    return 4 * F.least(a, b) >= 3 * F.greatest(a, b)


def _candidate_lists(sets: DataFrame) -> DataFrame:
    """Lists of sets that may be linked: ``kind``, ``key``, ``doc_id``, ``n``, ``members``
    and ``frequent``, how many shingles of the set's sketch may be in long lists."""
    postings = sets.where("n > 1").select("doc_id", "n", F.posexplode("sketch").alias("at", "key"))
    lengths = postings.groupBy("key").agg(F.count(F.lit(1)).alias("members"))
    shared = stored(postings.join(lengths.where("members > 1"), "key"), "postings")

    small = shared.where(F.col("n") <= SKETCH).groupBy("n").agg(F.count(F.lit(1)), F.sum("members"), F.countDistinct("doc_id"))
    limit = best_boundary({n: (scan + rows, docs * (n // 4 + 2) * (n // 4 + 1) // 2) for n, rows, scan, docs in small.collect()})

    # Shingles that no other set has are the rarest of all, so they come first in a small set's order.
    rare_first = F.array_sort(F.collect_list(F.struct("members", "key")))
    light = shared.where(F.col("n") <= limit).groupBy("doc_id", "n").agg(rare_first.alias("s"))
    head = F.expr("slice(s, 1, greatest(0, cast(floor(n / 4) + 2 - (n - size(s)) as int))).key")
    pairs = F.expr("flatten(transform(sequence(1, size(h) - 1), i -> transform(slice(h, i + 1, size(h)), y -> xxhash64(h[i - 1], y))))")
    light = light.select("doc_id", "n", head.alias("h")).where("size(h) > 1").select("doc_id", "n", F.explode(pairs).alias("key"))
    subset_lengths = light.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    light = light.join(subset_lengths, "key").select(F.lit(0).alias("kind"), "key", "doc_id", "n", "members", F.lit(SKETCH).cast("long").alias("frequent"))

    frequent = F.count_if(F.col("members") > LONG_LIST).over(Window.partitionBy("doc_id"))
    heavy = shared.where(4 * F.col("n") > 3 * limit).withColumn("frequent", frequent)
    common = F.col("frequent") >= FREQUENT_SHARE * F.least("n", F.lit(SKETCH))
    heavy = heavy.where((F.col("members") <= LONG_LIST) | (common & (F.col("at") < FREQUENT_SKETCH)))
    return light.union(heavy.select(F.lit(limit + 1).alias("kind"), "key", "doc_id", "n", "members", "frequent"))


def _list_blocks(lists: DataFrame) -> DataFrame:
    """Blocks of sets to compare: four columns that name the block, and ``doc_id``.

    Lists are cut into chunks, and every two chunks form a block. A list whose
    sets all belong to one component has nothing left to compare.
    """
    chunks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    open_lists = lists.groupBy("kind", "key").agg(chunks.alias("g"), F.min("component").alias("low"), F.max("component").alias("high"))
    cut = lists.join(open_lists.where("low < high"), ["kind", "key"])
    cut = cut.withColumn("c", F.pmod(F.xxhash64("doc_id"), F.col("g")).cast("int"))
    cut = cut.withColumn("d", F.explode(F.sequence(F.lit(0), F.col("g") - 1)))
    return cut.select("kind", "key", F.least("c", "d").alias("i"), F.greatest("c", "d").alias("j"), "doc_id", "component", "n")


def _pair_blocks(lists: DataFrame) -> DataFrame:
    """Blocks of a set and its possible partners from short lists.

    Each pair is kept once however many lists it is in, and only if these and
    the frequent shingles of both sets could make up a link.
    """
    other = lists.select("kind", "key", *(F.col(x).alias(y) for x, y in (("doc_id", "b"), ("n", "m"), ("component", "other"), ("frequent", "f"))))
    fits = (F.col("doc_id") < F.col("b")) & (F.col("component") != F.col("other")) & _similar_size(F.col("n"), F.col("m"))
    pairs = lists.join(other, ["kind", "key"]).where(fits & (F.greatest("n", "m") >= F.col("kind")))
    most = F.count(F.lit(1)) + F.max(F.least("frequent", "f"))
    pairs = pairs.groupBy(F.col("doc_id").alias("a"), "b").agg(most.alias("most"), F.first(F.least("n", "m", F.lit(SKETCH))).alias("size"))
    pairs = pairs.where(F.col("most") >= COMMON_SHARE * F.col("size"))
    around = pairs.select("a", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return around.select(F.lit(-1).alias("kind"), F.col("a").alias("key"), F.lit(0).alias("i"), F.lit(0).alias("j"), "doc_id")


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition(*NAME).sortWithinPartitions(*NAME)


def _links_in(blocks: DataFrame, docs: DataFrame) -> DataFrame:
    """Links within blocks, by the whole texts of their members."""
    blocks = stored(blocks.select(*NAME, "doc_id"), "candidate_blocks")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    needed = F.broadcast(blocks.select(slot.alias("slot")).distinct())
    texts = docs.withColumn("slot", slot).join(needed, "slot", "left_semi").drop("slot")
    rows = blocks.join(texts, "doc_id").select(*NAME, "doc_id", "text")
    return _by_block(rows).mapInArrow(_compare, "a long, b long")


def _components(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all distinct sets that are linked to others."""
    lists = stored(_candidate_lists(sets), "candidate_lists")
    long, short = lists.where(F.col("members") > LONG_LIST), lists.where(F.col("members") <= LONG_LIST)

    first = long.groupBy("doc_id").agg(F.min(F.struct("kind", "key", "n")).alias("list")).select("doc_id", "list.*")
    found = connected_components(_links_in(_list_blocks(first.withColumn("component", F.col("doc_id"))), docs))

    def placed(some: DataFrame) -> DataFrame:
        known = found.withColumnRenamed("node", "doc_id")
        return some.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))

    def joined(links: DataFrame) -> DataFrame:
        return connected_components(found.toDF("a", "b").union(links))

    sketches = _list_blocks(placed(long)).join(sets.select("doc_id", "sketch"), "doc_id")
    likely = _by_block(sketches.select(*NAME, "doc_id", "component", "n", "sketch")).mapInArrow(_likely, "kind int, key long, i int, j int, doc_id long")
    found = joined(_links_in(likely, docs))
    return joined(_links_in(_pair_blocks(placed(short)), docs))


def similar_documents(documents: DataFrame) -> DataFrame:
    """Group documents that are linked by near-duplicate texts.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself
    included. Letters A to Z count as lower case. A text of fewer than five
    words is one shingle; NULL, empty and blank texts have none and are linked
    with nothing. Rows that repeat a ``doc_id`` count as one document.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"
    profiles = stored(docs.mapInArrow(_sketches, schema), "shingle_sets")
    key = ["n_shingles", "set_a", "set_b"]
    sets = profiles.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    sets = stored(sets.withColumnRenamed("n_shingles", "n"), "distinct_sets")

    found = _components(sets, docs)
    representatives = sets.select(F.col("n").alias("n_shingles"), "set_a", "set_b", F.col("doc_id").alias("node"))
    grouped = profiles.drop("sketch").join(representatives, key, "left").join(found, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"))
