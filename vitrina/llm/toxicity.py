"""Toxic spans and document scores from a linear-chain conditional random field.

Every word is in one of two states, clean or toxic. The field weighs what a word looks like (itself or
its beginning, if these are in the lexicon) and how states follow each other. The forward-backward
recursion gives each word's probability of being toxic; a document's score is the probability that at
least one of its words is, or that it is toxic without any telling word.

Learning: labels exist for documents only. Words and word beginnings that occur almost only in toxic
documents, and too often there for chance, form the lexicon and label the words of those documents;
the same words in clean documents are labelled clean. The field's weights then maximise the likelihood
of these labels. It is fitted on at most `SAMPLE` labelled documents, chosen by a hash of their id, around
every telling word of theirs. All stretches of one document count as `WINDOWS` at most, so that a long text
has no more say than others. Scoring covers every word of every text.

Scoring needs no shuffle. Words outside the lexicon share one weight, so that a stretch of them is one
matrix power, and most texts take a set lookup per word.

Odd input: null, empty and blank texts get the share of toxic documents among those without telling
words; without labels nothing is toxic; repeated label rows count as often as they occur; existing
columns called like the results are replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.contamination import words_of

SAMPLE, WINDOWS, REACH = 20_000, 10, 3
#: Of the documents with a lexicon entry, the least share that is toxic; of the toxic documents, the
#: least share that has it; and the least evidence (log-likelihood ratio).
PRECISION, COVERAGE, EVIDENCE = 0.97, 0.015, 16.0
HEADS = (4, 5, 6)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def looks(word: bytes) -> list[bytes]:
    """The word's beginnings and the word itself, the most common first."""
    return [*(word[:n] + b"*" for n in HEADS if len(word) > n), word]


def choose_lexicon(counts: Sequence[tuple[bytes, int, int]], toxic: int, clean: int) -> list[bytes]:
    """Entries of ``counts`` (look, toxic documents, clean documents) that tell toxic documents."""
    usual, chosen = toxic / max(1, toxic + clean), []
    for look, bad, good in counts:
        share = bad / (bad + good)
        if bad >= COVERAGE * toxic and share >= PRECISION and share > usual:
            evidence = 2 * (bad * log(share / usual) + (good * log((1 - share) / (1 - usual)) if good else 0))
            if evidence >= EVIDENCE:
                chosen.append(look)
    return sorted(chosen)


@dataclass
class Tagger:
    """The field: a weight for the toxic state of each lexicon entry and of other words, and of each
    pair of neighbouring states; ``base`` is the score of a text without telling words."""

    lexicon: dict[bytes, int] = field(default_factory=dict)
    emission: np.ndarray = field(default_factory=lambda: np.array([-8.0]))
    transition: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    base: float = 0.0

    def __post_init__(self) -> None:
        self.starts = {look.rstrip(b"*")[:min(HEADS)] for look in self.lexicon}
        self.step = np.exp(self.transition)
        quiet = self.step * np.exp([0.0, self.emission[0]])
        self.quiet = quiet / np.abs(np.linalg.eigvals(quiet)).max()

    def hits(self, text: bytes) -> tuple[list[int], list[int], int]:
        """Places and numbers of the words in the lexicon, and the number of all words."""
        words, starts, places, numbers = words_of(text), self.starts, [], []
        shortest = min(HEADS)
        for at in [k for k, w in enumerate(words) if w[:shortest] in starts]:
            number = next((self.lexicon[x] for x in looks(words[at]) if x in self.lexicon), 0)
            if number:
                places.append(at)
                numbers.append(number)
        return places, numbers, len(words)

    def marginals(self, places: Sequence[int], numbers: Sequence[int], size: int) -> np.ndarray:
        """Probability of the toxic state at each hit, given all words of the text."""
        gaps = np.diff([-1, *places, size]) - 1
        between = [np.linalg.matrix_power(self.quiet, int(g)) for g in gaps]
        weights = np.exp(np.column_stack([np.zeros(len(numbers)), self.emission[list(numbers)]]))
        forward, state = [], np.array([1.0, 0.0])  # a text starts clean
        for gap, weight in zip(between, weights):
            state = state @ gap @ self.step * weight
            state /= state.sum()
            forward.append(state)
        result, state = np.empty(len(numbers)), between[-1].sum(axis=1)
        for k in range(len(numbers) - 1, -1, -1):
            both = forward[k] * state
            result[k] = both[1] / both.sum()
            state = between[k] @ (self.step @ (weights[k] * state))
            state /= state.sum()
        return result


def fit_field(lines: np.ndarray, labels: np.ndarray, times: np.ndarray, entries: int, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Emission and transition weights from equally long lines of word numbers, their states, and how often each line counts.

    Gradient ascent (Adam) on the penalised likelihood; the gradient is what the labels show minus
    what the field expects.
    """
    emission, transition = np.zeros(entries + 1), np.zeros((2, 2))
    n, length = lines.shape
    before = np.concatenate([np.zeros((n, 1), np.int64), labels[:, :-1]], axis=1)
    weight = np.repeat(times[:, None], length, axis=1)
    seen = np.bincount(lines.ravel(), (labels * weight).ravel(), entries + 1)
    seen_pairs = np.bincount((2 * before + labels).ravel(), weight.ravel(), minlength=4).reshape(2, 2)
    weights = np.concatenate([emission, transition.ravel()])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, rounds + 1):
        emission, transition = weights[:-4], weights[-4:].reshape(2, 2)
        step, look = np.exp(transition), np.stack([np.ones(lines.shape), np.exp(emission[lines])], axis=2)
        forward, backward = np.empty((length + 1, n, 2)), np.ones((length + 1, n, 2))
        forward[0] = [1.0, 0.0]
        for k in range(length):
            forward[k + 1] = forward[k] @ step * look[:, k]
            forward[k + 1] /= forward[k + 1].sum(axis=1, keepdims=True)
        for k in range(length - 1, -1, -1):
            backward[k] = (backward[k + 1] * look[:, k]) @ step.T
            backward[k] /= backward[k].sum(axis=1, keepdims=True)
        toxic, pairs = np.empty(lines.shape), np.zeros((2, 2))
        for k in range(length):
            both = forward[k][:, :, None] * step * (look[:, k] * backward[k + 1])[:, None, :]
            both /= both.sum(axis=(1, 2), keepdims=True)
            toxic[:, k], pairs = both[:, :, 1].sum(axis=1), pairs + np.tensordot(times, both, 1)
        expected = np.bincount(lines.ravel(), (toxic * weight).ravel(), entries + 1)
        slope = np.concatenate([seen - expected, (seen_pairs - pairs).ravel()]) - 0.1 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + 0.2 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return weights[:-4], weights[-4:].reshape(2, 2)


def fit(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``."""
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE)  # so few rows may be broadcast
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in batch.itertuples(index=False):
                own = {look for word in set(words_of(text or b"")) for look in looks(word)}
                counts[toxic].update(own)
                counts[toxic][b""] += 1  # all documents
            bad = counts[1]
            yield pd.DataFrame([(x, bad[x], counts[0][x]) for x in bad.keys() | counts[0].keys()], columns=["look", "bad", "good"])

    counted = sample.mapInPandas(count, "look binary, bad long, good long").groupBy("look").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    telling = (F.col("bad") >= 2) & (F.col("bad") >= PRECISION * (F.col("bad") + F.col("good")))  # few, and of a bounded sample
    rows = [(bytes(r["look"]), r["bad"], r["good"]) for r in counted.where(telling | (F.col("look") == F.lit(b""))).collect()]
    totals = next(((bad, good) for look, bad, good in rows if not look), (0, 0))
    lexicon = {look: k for k, look in enumerate(choose_lexicon([r for r in rows if r[0]], *totals), 1)}
    if not lexicon:
        return Tagger(base=totals[0] / max(1, sum(totals)))
    rough = Tagger(lexicon)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = []
            for text, toxic in batch.itertuples(index=False):
                places, numbers, size = rough.hits(text or b"")
                line = np.zeros(size + 2 * REACH + 1, np.int64)
                line[np.array(places, np.int64) + REACH] = numbers
                for at in places or [size // 2]:
                    lines.append((toxic, bool(places), min(1.0, WINDOWS / max(1, len(places))), line[at:at + 2 * REACH + 1]))
            yield pd.DataFrame(lines, columns=["toxic", "telling", "times", "line"])

    every = sample.mapInPandas(windows, "toxic int, telling boolean, times double, line array<int>")
    found = every.groupBy("toxic", "telling", "line").agg(F.sum("times").alias("times")).orderBy("toxic", "telling", "line").toPandas()
    lines = np.array(found["line"].to_list(), np.int64)
    emission, transition = fit_field(lines, (lines > 0) * found["toxic"].to_numpy(np.int64)[:, None], found["times"].to_numpy(), len(lexicon))
    silent = found[~found["telling"]]
    return Tagger(lexicon, emission, transition, float((silent["times"] @ silent["toxic"] + 0.1) / (silent["times"].sum() + 1)))


def score(docs: DataFrame, tagger: Tagger, text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` and ``spans``: start, end (code points, end exclusive) and probability
    of each word that is toxic with a probability of at least ``least``."""

    @F.pandas_udf("struct<score: double, spans: array<struct<start: bigint, end: bigint, probability: double>>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                places, numbers, size = tagger.hits(value) if value else ((), (), 0)
                spans, clean = [], 1 - tagger.base
                if places:
                    toxic = tagger.marginals(places, numbers, size)
                    clean *= float(np.prod(1 - toxic))
                    words = list(_WORD.finditer(value.decode()))
                    spans = [{"start": words[at].start(), "end": words[at].end(), "probability": float(p)}
                             for at, p in zip(places, toxic) if p >= least]
                rows.append((1 - clean, spans))
            yield pd.DataFrame(rows, columns=["score", "spans"])

    tagged = docs.withColumn("_tagged", tag(F.col(text).cast("binary")))
    return tagged.withColumns({"score": F.col("_tagged.score"), "spans": F.col("_tagged.spans")}).drop("_tagged")
