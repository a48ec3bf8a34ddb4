"""Secrets in documents: fixed patterns, and a conditional random field for the rest.

Passwords and keys must not reach a training corpus. Patterns find the usual
forms. A linear-chain conditional random field then tags further tokens as the
begin of a secret, inside one, or outside, from their shape, the words around
them and features of the whole document. It learns from the patterns' finds in a
bounded sample, as they stand and written in other ways that no pattern matches,
so that it knows a secret by itself and by its company, not by the pattern.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.llm.tokens import with_length

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")
#: What documents with a pattern's find contain at least; used to draw the sample.
HINT = r"(?i)(?:passw|secret|token|api_?key)[^\n]{0,6}[:=]|AKIA|[0-9a-f]{24}"

#: A token that may belong to a secret; it also needs a digit, or a capital after a
#: small letter. All other tokens are outside.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{6,}")
INNER_CAPITAL = re.compile(r"[a-z][A-Z]")
#: Other ways in which people write a secret down.
FORMS = (
    "password is {}", "the password {} works", "pw {}", "passphrase {}", "Authorization: Bearer {}", "auth {}", "credentials admin / {}",
    "log in with {}", "key {}", "api key is {}", "use {} to sign in", "--token {}", "-p {}", "secret {}", "{}",
)
#: Documents with and without a hint that the tagger is fitted on, each at most.
SAMPLE = 1500
OUTSIDE, BEGIN, INSIDE = range(3)
REPLACEMENT = "<secret>"
#: Characters around a token that are searched for its neighbouring words.
REACH = 48


#: Times that a document with secrets is learned from with others in their place.
REWRITTEN = 4


class Secret(NamedTuple):
    """Span ``start`` to ``end`` in code points; the secret itself begins at ``value``."""

    start: int
    kind: int
    end: int
    value: int


def pattern_secrets(text: str) -> list[Secret]:
    """Finds of the fixed patterns, by start and kind."""
    found = [Secret(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Secret(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [Secret(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def file_features(text: str) -> list[str]:
    """Features of the whole document: how much it looks like code or settings."""
    lines = text.count("\n") + 1
    return [f"file:assignments{min(3, int(4 * text.count('=') / lines))}", f"file:braces{int('{' in text and '}' in text)}"]


def token_features(text: str, start: int, end: int) -> list[str]:
    """Features of one token: its shape and the words beside it."""
    token = text[start:end]
    shape = re.sub(r"(.)\1+", r"\1", re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", token))))
    letters = {c for c in token if c.isalpha()}
    before = text[max(0, start - REACH) : start].lower().split()[-2:]
    after = text[end : end + REACH].lower().split()[:1]
    return [
        "bias",
        f"shape:{shape if len(shape) < 6 else 'mixed'}",
        f"changes:{min(6, len(shape) // 3)}",
        f"length:{min(5, len(token) // 8)}",
        f"hex:{bool(letters) and not letters - set('abcdefABCDEF')}",
        f"digits:{not letters}",
        f"dots:{min(3, token.count('.'))}",
        f"left:{text[start - 1 : start]}",
        f"right:{text[end : end + 1]}",
        *(f"before{i}:{w}" for i, w in enumerate(reversed(before))),
        *(f"after:{w}" for w in after),
    ]


def chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of candidate tokens with no other word between them.

    A word that can't belong to a secret is outside in every tagging, so the
    best tags on its two sides don't depend on each other, and each run can be
    decoded by itself.
    """
    chain: list[tuple[int, int]] = []
    for m in CANDIDATE.finditer(text):
        if not any(map(str.isdigit, m[0])) and not INNER_CAPITAL.search(m[0]):
            continue
        if chain and any(map(str.isalnum, text[chain[-1][1] : m.start()])):
            yield chain
            chain = []
        chain.append(m.span())
    if chain:
        yield chain


class Tagger(NamedTuple):
    """Weights of the random field: per feature and tag, and per pair of tags.

    A chain starts and ends beside an outside token.
    """

    weights: dict[str, tuple[float, float, float]]
    moves: list[list[float]]

    def tags(self, features: list[list[str]]) -> list[int]:
        """The most likely tags of a chain, by the Viterbi algorithm."""
        nothing = (0.0, 0.0, 0.0)
        best, back = [0.0, -math.inf, -math.inf], []
        for own in features:
            scores = [sum(x) for x in zip(*(self.weights.get(f, nothing) for f in own))]
            come = [max(range(3), key=lambda s: best[s] + self.moves[s][t]) for t in range(3)]
            best = [best[s] + self.moves[s][t] + scores[t] for t, s in enumerate(come)]
            back.append(come)
        tag = max(range(3), key=lambda s: best[s] + self.moves[s][OUTSIDE])
        out = []
        for come in reversed(back):
            out.append(tag)
            tag = come[tag]
        return out[::-1]


def fit_tagger(examples: list[tuple[list[list[str]], list[int]]], steps: int = 150, penalty: float = 0.02) -> Tagger:
    """Fit the weights to tagged chains by gradient ascent on the likelihood.

    The forward and backward sums run over all chains at once. Features seen
    once are left out; without examples every token is outside.
    """
    count: dict[str, int] = {}
    for features, _ in examples:
        for f in {f for own in features for f in own}:
            count[f] = count.get(f, 0) + 1
    names = sorted(f for f, n in count.items() if n > 1)
    index = {f: i for i, f in enumerate(names)}
    blocked = np.zeros((3, 3))
    blocked[OUTSIDE, INSIDE] = -1e4
    if not names:
        return Tagger({"bias": (0.0, -1e4, -1e4)}, blocked.tolist())

    longest = max(len(tags) for _, tags in examples)
    shape = (len(examples), longest)
    gold, there = np.zeros(shape, int), np.zeros(shape, bool)
    cells, columns = [], []
    for i, (features, tags) in enumerate(examples):
        gold[i, : len(tags)], there[i, : len(tags)] = tags, True
        for t, own in enumerate(features):
            ids = [index[f] for f in own if f in index]
            cells += [i * longest + t] * len(ids)
            columns += ids
    cells, columns = np.array(cells), np.array(columns)
    rows = np.arange(len(examples))
    truth = np.eye(3)[gold] * there[..., None]

    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))

    weights, moves = np.zeros((len(names), 3)), np.zeros((3, 3))
    pace_w, pace_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(steps):
        scores = np.zeros((shape[0] * longest, 3))
        np.add.at(scores, cells, weights[columns])
        scores = scores.reshape(*shape, 3)
        step = moves + blocked
        forward, backward = np.zeros((*shape, 3)), np.zeros((*shape, 3))
        forward[:, 0] = step[OUTSIDE] + scores[:, 0]
        for t in range(1, longest):
            now = log_sum(forward[:, t - 1, :, None] + step, 1) + scores[:, t]
            forward[:, t] = np.where(there[:, t, None], now, forward[:, t - 1])
        last = there.sum(1) - 1
        backward[rows, last] = step[:, OUTSIDE]
        for t in range(longest - 2, -1, -1):
            now = log_sum(step + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where((t < last)[:, None], now, backward[:, t])
        total = log_sum(forward[rows, last] + step[:, OUTSIDE], 1)
        chance = np.exp(forward + backward - total[:, None, None]) * there[..., None]
        change = np.zeros_like(weights)
        np.add.at(change, columns, (truth - chance).reshape(-1, 3)[cells])
        turn = truth[:, 0].sum(0)[None, :] * [[1], [0], [0]] - chance[:, 0].sum(0)[None, :] * [[1], [0], [0]]
        turn = turn + ((truth - chance)[rows, last].sum(0)[:, None] * [[1, 0, 0]])
        for t in range(1, longest):
            both = there[:, t]
            pair = forward[both, t - 1, :, None] + step + (scores[both, t] + backward[both, t])[:, None, :] - total[both, None, None]
            turn = turn + np.einsum("ni,nj->ij", truth[both, t - 1], truth[both, t]) - np.exp(pair).sum(0)
        for value, slope, pace in ((weights, change - penalty * weights, pace_w), (moves, turn - penalty * moves, pace_m)):
            pace += slope**2
            value += 0.5 * slope / np.sqrt(pace)
    return Tagger({f: tuple(w) for f, w in zip(names, weights.tolist())}, (moves + blocked).tolist())


def rewritten(text: str, secrets: list[Secret], turn: int) -> tuple[str, list[Secret]]:
    """The text with other secrets in place of its own, and where they are then.

    A hash of the old secret and of ``turn`` chooses one of ``FORMS`` and gives the
    new secret, 8 to 31 letters and digits, or leaves the old one as it is.
    """
    parts, moved, at, length = [], [], 0, 0
    for s in secrets:
        if s.start < at:
            continue
        value = text[s.value : s.end]
        chance = hashlib.sha256(f"{turn}:{value}".encode()).digest()
        before, _, after = FORMS[chance[0] % len(FORMS)].partition("{}")
        if chance[1] % 4:
            value = base64.b64encode(chance[4:], b"Zq").decode()[: 8 + chance[2] % 24]
        parts += [text[at : s.start], before, value, after]
        start = length + s.start - at + len(before)
        moved.append(Secret(start, s.kind, start + len(value), start))
        length, at = start + len(value) + len(after), s.end
    return "".join([*parts, text[at:]]), moved


def examples(text: str, secrets: list[Secret], longest: int = 32) -> Iterator[tuple[list[list[str]], list[int]]]:
    """Chains of a document, tagged by its secrets; cut at ``longest`` tokens."""
    about = file_features(text)
    for chain in chains(text):
        tags, last = [], None
        for start, end in chain:
            own = next((s for s in secrets if s.value < end and start < s.end), None)
            tags.append(OUTSIDE if own is None else INSIDE if own is last else BEGIN)
            last = own
        features = [token_features(text, *span) + about for span in chain]
        for i in range(0, len(chain), longest):
            tags[i] = min(tags[i], BEGIN)
            yield features[i : i + longest], tags[i : i + longest]


def document_examples(text: str) -> Iterator[tuple[list[list[str]], list[int]]]:
    """The chains of a document as it is, and with its secrets written in other ways."""
    secrets = pattern_secrets(text)
    yield from examples(text, secrets)
    for turn in range(REWRITTEN if secrets else 0):
        yield from examples(*rewritten(text, secrets, turn))


def learn_tagger(documents: DataFrame, sample: int = SAMPLE) -> Tagger:
    """Fit the tagger on at most ``sample`` documents with a secret's hint and as
    many without one but with digits, drawn by the hash of their text."""
    texts = documents.select("text", F.xxhash64("text").alias("draw"), F.col("text").rlike(HINT).alias("hint"))
    texts = texts.where(F.col("hint") | F.col("text").rlike("[0-9]{2}"))
    # Only hashes are ranked; the texts themselves are fetched afterwards.
    hashes = texts.select("hint", "draw").distinct()
    drawn = hashes.where("hint").orderBy("draw").limit(sample).union(hashes.where("not hint").orderBy("draw").limit(sample))
    rows = texts.join(F.broadcast(drawn), ["hint", "draw"]).dropDuplicates(["draw"]).orderBy("draw").select("text").toLocalIterator()
    return fit_tagger([example for row in rows for example in document_examples(row.text)])


def find_secrets(text: str, tagger: Tagger) -> tuple[list[Secret], list[Secret]]:
    """Finds of the patterns, and those that only the tagger has."""
    base = pattern_secrets(text)
    more: list[Secret] = []
    about = None
    for chain in chains(text):
        about = about or file_features(text)
        span = None
        for (start, end), tag in zip(chain, tagger.tags([token_features(text, *x) + about for x in chain])):
            if tag == INSIDE and span:
                span = Secret(span.start, 3, end, span.start)
                more[-1] = span
            elif tag != OUTSIDE:
                span = Secret(start, 3, end, start)
                more.append(span)
            else:
                span = None
    return base, [s for s in more if not any(s.start < b.end and b.start < s.end for b in base)]


def _named(secrets: list[Secret]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in secrets)


def scan_secrets(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Secrets of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored and NULL counts as
    the empty text, which has none. Returns per input row the number of finds of
    each pattern (``n_assign``, ``n_access``, ``n_hex``) and of the tagger
    (``n_tagged``), all ``spans`` as ``kind:start:end`` in code points, and
    ``base_sha256`` over the patterns' spans alone, to compare runs.
    """
    tagger = tagger or learn_tagger(documents)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                base, more = find_secrets(text or "", tagger)
                counts = [sum(s.kind == k for s in base) for k in range(3)]
                digest = hashlib.sha256(_named(base).encode()).hexdigest()
                rows.append((*counts, len(more), digest, _named(sorted(base + more))))
            columns = list(zip(*rows)) if rows else [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            arrays = [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_assign", "n_access", "n_hex", "n_tagged", "base_sha256", "spans"])

    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_tagged long, base_sha256 string, spans string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def redact(text: str, secrets: list[Secret]) -> str:
    """The text with every secret's value replaced; overlapping ones by one mark."""
    parts, at = [], 0
    for value, end in sorted((s.value, s.end) for s in secrets):
        if value >= at:
            parts += [text[at:value], REPLACEMENT]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """The documents with their secrets replaced by ``<secret>``.

    All columns stay as they are but ``text``, and ``n_chars`` where there is
    one. A NULL text stays NULL.
    """
    tagger = tagger or learn_tagger(documents)
    at = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in batch.column(at).to_pylist():
                base, more = find_secrets(text, tagger) if text else ([], [])
                texts.append(redact(text, base + more) if base or more else text)
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return with_length(documents.mapInArrow(clean, documents.schema))
