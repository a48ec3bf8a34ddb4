"""Ranked search for many queries over all documents, by groups of equal term masks.

A query's documents are grouped by the set of its terms that they hold, written
as a bitmap. No document of a group can score more than the sum of the best
values its terms have anywhere, so the groups are evaluated from the highest
such sum down, and all others are left out as soon as the worst of the best
``TOP`` documents beats them. The result is exact.

The documents are read once. What they hold of the queries' terms is stored, a
small part of the text, and gives both the corpus counts and the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotope.llm.terms import TERMS, Vocabulary
from biotope.session import stored

#: Documents returned for each query.
TOP = 10
#: Queries searched for in one pass over the documents; their terms fit a task's memory.
QUERIES = 1000
#: Groups that the best documents of all tasks are cut into before the last ranking.
RANKING_GROUPS = 64


def query_terms(queries: DataFrame, key: str) -> DataFrame:
    """``key`` and ``terms``, the distinct term hashes of each query."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.zeros(0, np.int64)] * len(batch)
            for words in TERMS.words(batch.column(1)):
                for row in np.unique(words.rows).tolist():
                    terms[words.first_row + row] = np.unique(words.hashes[words.rows == row]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], names=[key, "terms"])

    kind = queries.schema[key].dataType.simpleString()
    found = queries.select(key, "text").mapInArrow(cut, f"`{key}` {kind}, terms array<bigint>")
    return found.select(key, F.explode("terms").alias("term")).groupBy(key).agg(F.collect_set("term").alias("terms"))


def term_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document ``doc_id``, ``n`` (its terms with repeats) and the arrays
    ``terms`` (numbers of those in ``vocabulary``) and ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in TERMS.words(batch.column(1)):
                rows, terms, counts = vocabulary.count(words)
                offsets = np.searchsorted(rows, np.arange(words.n_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first_row, words.n_rows),
                        pa.array(np.bincount(words.rows, minlength=words.n_rows).astype(np.int64)),
                        pa.ListArray.from_arrays(offsets, pa.array(terms.astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
                    ],
                    names=["doc_id", "n", "terms", "counts"],
                )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class Best:
    """The best documents of one query seen so far, best first."""

    def __init__(self, top: int):
        self.top = top
        self.scores = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)
        self.named = np.zeros(0, bool)

    @property
    def least(self) -> int:
        """A document must score this much to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, named: np.ndarray) -> None:
        scores, ids, named = (np.concatenate(x) for x in ((self.scores, scores), (self.ids, ids), (self.named, named)))
        best = np.lexsort((ids, ~named, -scores))
        best = best[scores[best] > 0][: self.top]
        self.scores, self.ids, self.named = scores[best], ids[best], named[best]


class Block:
    """The matched terms of some documents, with the value of each."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, total: int, count: int):
        ids = batch.column(0)
        self.named = ids.is_valid().to_numpy(zero_copy_only=False)
        self.ids = ids.fill_null(0).to_numpy()
        terms, counts = batch.column(2), batch.column(3)
        self.offsets = terms.offsets.to_numpy().astype(np.int64)
        self.offsets = self.offsets - self.offsets[0]
        docs = np.repeat(np.arange(len(ids)), np.diff(self.offsets))
        length = 10 + (90 * batch.column(1).to_numpy().astype(np.int64) * count) // max(1, total)
        times = counts.flatten().to_numpy().astype(np.int64)
        self.terms = terms.flatten().to_numpy()
        self.values = weights[self.terms] * ((1_000_000_000 * times) // (1000 * times + 8 * length[docs]))
        # The same pairs by term: which documents hold it, and the most that it gives to any of them.
        order = np.argsort(self.terms, kind="stable")
        self.docs_by_term = docs[order]
        self.bounds = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, self.terms, self.values)

    def search(self, query: np.ndarray, best: Best) -> None:
        """Add the documents of this block that belong to the best of ``query``."""
        query = query[self.bounds[query] < self.bounds[query + 1]]
        group = np.zeros(len(self.ids), np.int64)
        bound = np.zeros(len(self.ids), np.int64)
        # A bitmap holds 32 terms beside the number of the group found by the terms before.
        for first in range(0, len(query), 32):
            mask = group << 32
            for bit, term in enumerate(query[first : first + 32].tolist()):
                docs = self.docs_by_term[self.bounds[term] : self.bounds[term + 1]]
                mask[docs] |= 1 << bit
                bound[docs] += self.most[term]
            group = np.unique(mask, return_inverse=True)[1] if len(query) > 32 else mask
        masks, one, sizes = np.unique(group, return_index=True, return_counts=True)
        order = np.argsort(-bound[one], kind="stable")
        order = order[bound[one][order] >= best.least]
        if not len(order):
            return
        members = np.argsort(group, kind="stable")
        ends = np.cumsum(sizes)
        wanted = np.zeros(len(self.most), bool)
        wanted[query] = True
        done, step = 0, 4
        while done < len(order) and bound[one[order[done]]] >= best.least:
            chosen = order[done : done + step]
            docs = np.concatenate([members[ends[g] - sizes[g] : ends[g]] for g in chosen.tolist()])
            best.add(self._scores(docs, wanted), self.ids[docs], self.named[docs])
            done, step = done + step, step * 2

    def _scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        lengths = self.offsets[docs + 1] - self.offsets[docs]
        starts = np.cumsum(lengths) - lengths
        pairs = np.arange(int(lengths.sum())) + np.repeat(self.offsets[docs] - starts, lengths)
        values = np.where(wanted[self.terms[pairs]], self.values[pairs], 0)
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[starts + lengths] - sums[starts]


def search(documents: DataFrame, queries: DataFrame, key: str = "item_id", top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of every query, exactly.

    Takes ``doc_id`` and ``text`` of the documents, ``key`` and ``text`` of the
    queries; other columns are ignored. Returns ``key``, ``rank`` (from 1),
    ``doc_id`` and ``score``. Equal scores rank by ``doc_id``, NULL last. A
    document row counts as a document of its own, also where it repeats another;
    query rows with the same key form one query, a NULL key too. Rows without
    text hold no terms. Queries that no document answers have no row.
    """
    terms = stored(query_terms(queries, key), "query_terms").orderBy(key)
    found: list[DataFrame] = []
    block: list = []
    for row in terms.toLocalIterator():
        block.append(row)
        if len(block) == QUERIES:
            found.append(_search_block(documents, block, queries, key, top))
            block = []
    if block or not found:
        found.append(_search_block(documents, block, queries, key, top))
    return reduce(DataFrame.unionByName, found)


def _search_block(documents: DataFrame, block: Sequence, queries: DataFrame, key: str, top: int) -> DataFrame:
    """Search for some queries in all documents."""
    spark = documents.sparkSession
    wanted = [np.array(row.terms, np.int64).view(np.uint64) for row in block]
    vocabulary = Vocabulary(np.concatenate([*wanted, np.zeros(0, np.uint64)]))
    places = [np.sort(np.searchsorted(vocabulary.hashes, terms)) for terms in wanted]
    counted = stored(term_counts(documents, vocabulary), "query_term_counts")
    count, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in places]
        for batch in batches:
            part = Block(batch, weights, total, count)
            for query, so_far in zip(places, best):
                part.search(query, so_far)
        for number, so_far in enumerate(best):
            ids = pa.array(so_far.ids, pa.int64(), mask=~so_far.named)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number, np.int32)), ids, pa.array(so_far.scores)], names=["query", "doc_id", "score"])

    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id", "score"), F.lit(RANKING_GROUPS))
    ranked = counted.mapInArrow(rank, "query int, doc_id long, score long").withColumn("part", part)
    for group in (["query", "part"], ["query"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, row[key]) for i, row in enumerate(block)], f"query int, `{key}` {queries.schema[key].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "query").select(key, "rank", "doc_id", "score")
