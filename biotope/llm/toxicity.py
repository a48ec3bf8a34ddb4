"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Few texts are ever labelled, and "not labelled toxic" doesn't mean clean. So the
classifier never takes a text for a clean example. It compares confirmed toxic
texts with a plain sample of all texts, and takes the toxic part, known by its
share in the corpus (the class prior), out of that sample's risk. What remains
is the risk on clean text; it can't be negative, and as soon as it gets so the
classifier has begun to learn single texts by heart and takes a step back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotope.llm.terms import TERM_GAPS, Cutter, Vocabulary, Words
from biotope.session import stored

#: Words are told apart by their first bytes, so endings make no difference.
STEMS = Cutter(TERM_GAPS, stem=6)
#: About so many confirmed and unlabelled texts are learned from, at most.
CONFIRMED = 4000
UNLABELLED = 8000
#: A word marks a text if it is one in so many of its words at least.
MARKING = 500
#: Words that tell toxic texts apart mark so many confirmed ones at least, and more
#: than of the unlabelled ones by so many standard deviations.
MIN_TEXTS = 3
MIN_DEVIATION = 4.0
MAX_WORDS = 1024
#: Score from which a text counts as toxic.
THRESHOLD = 0.7


class Classifier(NamedTuple):
    """A linear classifier on the shares of single words in a text."""

    words: Vocabulary
    #: Log of how much more common each word is in toxic texts.
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, words: Words) -> np.ndarray:
        """One row per text: for each word, its share (2 % at most) times its log ratio."""
        rows, place, counts = self.words.count(words)
        lengths = np.bincount(words.rows, minlength=words.n_rows)
        out = np.zeros((words.n_rows, len(self.words)))
        out[rows, place] = np.minimum(2, 100 * counts / lengths[rows]) * self.ratios[place]
        return out

    def score(self, words: Words) -> np.ndarray:
        return _logistic(self.features(words) @ self.weights + self.bias)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_weights(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05, penalty: float = 0.001) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative positive-unlabelled risk.

    With the logistic loss, the risk is that of the toxic texts times ``prior``,
    plus what is left of the unlabelled texts' risk of being called toxic after
    the toxic ones' part is taken out.
    """
    toxic, unlabelled = (np.hstack([x, np.ones((len(x), 1))]) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        on_toxic, on_all = toxic @ weights, unlabelled @ weights
        clean_risk = np.logaddexp(0, on_all).mean() - prior * np.logaddexp(0, on_toxic).mean()
        slope = unlabelled.T @ _logistic(on_all) / len(unlabelled) - prior * (toxic.T @ _logistic(on_toxic)) / len(toxic)
        if clean_risk < 0:
            slope = -slope
        else:
            slope -= prior * (toxic.T @ _logistic(-on_toxic)) / len(toxic)
        slope[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _drawn(key: Column, total: int, sample: int) -> Column:
    """True for about ``sample`` of ``total`` rows, chosen by the hash of their key."""
    return F.pmod(F.xxhash64(key, F.lit("toxicity")), F.lit(1 << 30)) < int(min(1.0, sample / max(1, total)) * (1 << 30))


def learn_toxicity(documents: DataFrame, labels: DataFrame, prior: float | None = None) -> Classifier | None:
    """Fit the classifier; None if no document is confirmed to be toxic.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``. An id counts as toxic if any of its rows says so; NULL says
    nothing. ``prior`` is the share of toxic documents; by default it is that
    among the labelled ones, 0.9 at most.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_known, n_toxic = known.agg(F.count(F.lit(1)), F.count_if(F.col("toxic") == 1)).first()
    if not n_toxic:
        return None
    prior = min(0.9, n_toxic / n_known) if prior is None else prior
    confirmed = known.where("toxic = 1").where(_drawn(F.col("doc_id"), n_toxic, CONFIRMED)).select("doc_id", F.lit(True).alias("confirmed"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The ids are as few as the sample, whatever the number of labels.
    texts = texts.join(F.broadcast(confirmed), "doc_id", "left").withColumn("confirmed", F.coalesce("confirmed", F.lit(False)))
    texts = texts.withColumn("drawn", F.coalesce(_drawn(F.col("doc_id"), documents.count(), UNLABELLED), F.lit(False)))
    sample = stored(texts.where("confirmed or drawn").select("confirmed", "drawn", "text"), "toxicity_sample")
    n_confirmed, n_drawn = sample.agg(F.count_if("confirmed"), F.count_if("drawn")).first()
    if not n_confirmed or not n_drawn:
        return None
    words = _telling_words(sample, n_confirmed, n_drawn).collect()
    words = sorted((np.int64(r.word).view(np.uint64), r.ratio) for r in words)
    blank = Classifier(Vocabulary(np.array([w for w, _ in words], np.uint64)), np.array([r for _, r in words]), np.zeros(len(words)), 0.0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in STEMS.words(batch.column(2)):
                flags = [batch.column(i).slice(part.first_row, part.n_rows) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*flags, pa.array(list(blank.features(part)), pa.list_(pa.float64()))], names=["confirmed", "drawn", "x"])

    rows = sample.mapInArrow(describe, "confirmed boolean, drawn boolean, x array<double>").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, len(words))
    confirmed, drawn = (rows[c].to_numpy() for c in ("confirmed", "drawn"))
    weights, bias = fit_weights(x[confirmed], x[drawn], prior)
    return blank._replace(weights=weights, bias=bias)


def _telling_words(sample: DataFrame, n_confirmed: int, n_drawn: int) -> DataFrame:
    """``word`` and ``ratio`` of the words that stand out in confirmed texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in STEMS.words(batch.column(2)):
                words, place = np.unique(part.hashes, return_inverse=True)
                pairs, counts = np.unique(part.rows * len(words) + place, return_counts=True)
                pairs = pairs[counts * MARKING >= np.bincount(part.rows, minlength=part.n_rows)[pairs // max(1, len(words))]]
                rows = pa.array(pairs // max(1, len(words)) + part.first_row)
                marks = pa.array(words[pairs % max(1, len(words))].view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), marks], names=["confirmed", "drawn", "word"])

    words = sample.mapInArrow(cut, "confirmed boolean, drawn boolean, word long")
    counts = words.groupBy("word").agg(F.count_if("confirmed").alias("t"), F.count_if("drawn").alias("u")).where(F.col("t") >= MIN_TEXTS)
    toxic, all_ = (F.col("t") + 0.5) / (n_confirmed + 1), (F.col("u") + 0.5) / (n_drawn + 1)
    pooled = (F.col("t") + F.col("u")) / (n_confirmed + n_drawn)
    deviation = (toxic - all_) / F.sqrt(pooled * (1 - pooled) * (1 / n_confirmed + 1 / n_drawn) + 1e-12)
    rated = counts.select("word", F.log(toxic / all_).alias("ratio"), deviation.alias("deviation"))
    return rated.where(F.col("deviation") >= MIN_DEVIATION).orderBy(F.desc("deviation"), "word").limit(MAX_WORDS)


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column, classifier: Classifier | None = None) -> DataFrame:
    """How likely every document is toxic, judged by its whole text.

    ``held_out`` is a condition on ``doc_id``; labels and texts of documents that
    meet it are never learned from. Returns per input row ``doc_id``,
    ``held_out``, ``score`` (0 to 1) and ``predicted``, 1 from ``THRESHOLD`` on.
    A NULL text counts as empty and scores like any text without telling words.
    If no document is confirmed to be toxic, all scores are 0.
    """
    aside = F.coalesce(held_out, F.lit(False))
    model = classifier or learn_toxicity(documents.where(~aside), labels.where(~aside))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(part) if model else np.zeros(part.n_rows) for part in STEMS.words(batch.column(2))]
            scores = np.concatenate([*scores, np.zeros(0)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], names=["doc_id", "held_out", "score"])

    texts = documents.select(F.col("doc_id").cast("long"), aside.alias("held_out"), "text")
    scored = texts.mapInArrow(predict, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
