"""Language identification in two steps: the family first, then the language.

Telling Spanish from French takes other evidence than telling Romance from
Germanic languages, so one model for all languages wastes its weights. Here
linear support vector machines choose the language family from the text's
letter sequences; within the family, one machine for each pair of languages
votes. The machines are fitted on a bounded sample of labelled documents and
read every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotope.llm.tokens import mix, slices

#: Language families by ISO 639-1 code; a language that isn't here is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
UNKNOWN = "und"
#: Labelled documents that the machines are fitted on, for each language at most.
SAMPLE = 400
#: A sampled text is an example as a whole, and gives this many short ones of so
#: many characters, from places spread over all of it.
SHORT_EXAMPLES = 3
SHORT_LENGTH = 200
#: Letter sequences of these lengths in bytes are counted, each in one of ``FEATURES`` classes.
LENGTHS = (1, 2, 3, 4)
FEATURES = 1 << 12

_LETTER_CASE = np.arange(256, dtype=np.uint64)
_LETTER_CASE[65:91] = _LETTER_CASE[97:123]
# Digits, signs and white space all count as one gap between words.
_LETTER_CASE[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def profile(text: np.ndarray) -> np.ndarray:
    """Square roots of the shares of the letter sequences in a text's UTF-8 bytes."""
    symbols = _LETTER_CASE[text]
    symbols = symbols[np.concatenate(([True], (symbols[1:] != 0x20) | (symbols[:-1] != 0x20)))] if len(symbols) else symbols
    out = np.zeros(FEATURES, np.float32)
    key = np.zeros(len(symbols), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        if len(symbols) < n:
            break
        key = (key[: len(symbols) - n + 1] << np.uint64(8)) | symbols[n - 1 :]
        if n in LENGTHS:
            classes = (mix(key + np.uint64(n << 40)) & np.uint64(FEATURES - 1)).astype(np.int64)
            out += np.bincount(classes, minlength=FEATURES).astype(np.float32)
    return np.sqrt(out / max(1.0, out.sum()))


class Machine(NamedTuple):
    """A linear support vector machine that chooses between two classes."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


def fit_machine(first: str, second: str, x: np.ndarray, is_first: np.ndarray, rounds: int = 30, penalty: float = 1e-4) -> Machine:
    """Fit a machine by dual coordinate descent on the squared hinge loss.

    Both classes weigh the same, however many examples they have.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(is_first, 1.0, -1.0)
    share = np.where(is_first, is_first.mean(), 1 - is_first.mean())
    slack = penalty * len(x) * 2 * share / 2
    norm = np.einsum("ij,ij->i", x, x) + slack
    alpha, weights = np.zeros(len(x)), np.zeros(x.shape[1])
    random = np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(len(x)):
            slope = y[i] * (x[i] @ weights) - 1 + slack[i] * alpha[i]
            new = max(0.0, alpha[i] - slope / norm[i])
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return Machine(first, second, weights[:-1].astype(np.float32), float(weights[-1]))


class Classifier:
    """Machines between families, and between the languages of each family."""

    def __init__(self, languages: list[str], x: np.ndarray):
        families = [family_of(language) for language in languages]
        self.members = {f: sorted({l for l, g in zip(languages, families) if g == f}) for f in sorted(set(families))}
        self.machines = {"": self._fit(families, x)}
        for family, members in self.members.items():
            own = [i for i, f in enumerate(families) if f == family]
            self.machines[family] = self._fit([languages[i] for i in own], x[own]) if len(members) > 1 else []

    @staticmethod
    def _fit(labels: list[str], x: np.ndarray) -> list[Machine]:
        names = np.array(labels)
        machines = []
        for a, b in combinations(sorted(set(labels)), 2):
            own = (names == a) | (names == b)
            machines.append(fit_machine(a, b, x[own], names[own] == a))
        return machines

    def _choose(self, where: str, options: list[str], x: np.ndarray) -> tuple[str, float]:
        """The option with most votes (ties: with more margin) and how sure its votes are."""
        votes = dict.fromkeys(options, 0)
        margins = dict.fromkeys(options, 0.0)
        sure: dict[str, float] = dict.fromkeys(options, 1.0)
        for m in self.machines[where]:
            margin = float(x @ m.weights) + m.bias
            winner = m.first if margin >= 0 else m.second
            votes[winner] += 1
            margins[m.first] += margin
            margins[m.second] -= margin
            sure[winner] = min(sure[winner], 1 / (1 + np.exp(-3 * min(abs(margin), 10))))
        best = max(options, key=lambda o: (votes[o], margins[o], o))
        return best, sure[best]

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        if not self.members:
            return UNKNOWN, 0.0
        family, sure = self._choose("", list(self.members), x)
        language, surer = self._choose(family, self.members[family], x)
        return language, sure * surer


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Fit the classifier on at most ``sample`` texts per language, drawn by the
    hash of their text. Takes ``text`` and ``lang``; rows with a NULL are ignored."""
    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    labels, profiles = [], []
    for language in languages:
        drawn = known.where(F.col("lang") == language).orderBy(F.xxhash64("text"), "text").limit(sample)
        for row in drawn.select("text").toLocalIterator():
            starts = range(0, len(row.text), max(SHORT_LENGTH, -(-len(row.text) // SHORT_EXAMPLES)))
            for example in (row.text, *(row.text[a : a + SHORT_LENGTH] for a in starts)):
                labels.append(language)
                profiles.append(profile(np.frombuffer(example.encode(), np.uint8)))
    return Classifier(labels, np.array(profiles, np.float32).reshape(-1, FEATURES))


def identify_languages(documents: DataFrame, held_out: Column, classifier: Classifier | None = None) -> DataFrame:
    """Predict the language of every document from its whole text.

    Takes ``doc_id``, ``text`` and ``lang``; the labels of documents that are
    ``held_out`` are never read. Returns per input row ``doc_id``, ``held_out``,
    ``lang_pred`` (one of the labels learned from) and ``score`` between 0 and
    1. Texts without a letter, NULL included, get ``und`` and the score 0.
    """
    docs = documents.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = classifier or learn_languages(docs.where(~F.col("held_out")))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for _, data, offsets in slices(batch.column(2)):
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    language, score = model.predict(profile(data[a:b]))
                    languages.append(language)
                    scores.append(score)
            letters = batch.column(3).to_pylist()
            languages = [l if known else UNKNOWN for l, known in zip(languages, letters)]
            scores = [s if known else 0.0 for s, known in zip(scores, letters)]
            arrays = [batch.column(0), batch.column(1), pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "held_out", "lang_pred", "score"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long"), "held_out", "text", letter.alias("letter"))
    return texts.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")
