"""Document quality by weak supervision.

Several simple rules look at a document's measures. Each votes good (1) or bad (-1), or abstains (0).
No rule has to be right: expectation-maximisation over the votes of all documents estimates how often
each rule's votes hold for good and for bad documents, and these accuracies turn a document's votes
into the probability that it is good. A document is kept at a probability of one half or more.

How it scales: one pass measures each text within its own row; then the distinct vote patterns are
counted. There are at most 3 ** number-of-rules patterns, whatever the corpus, so estimation is a short
loop over a small table. The probability is again a plain expression on the votes.

Odd input: a null, empty or blank text has no words and is not kept; very long texts are measured
whole; without any documents the rules keep their assumed accuracy; existing columns called like the
results are replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import WORD, let, stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Below this many words, or above this share (%) of words in repeated windows, no vote helps.
LEAST_WORDS, MOST_REPEATED = 50, 50
ROUNDS = 50
#: Share of good documents, P(vote is 1 | good) and P(vote is 1 | bad) before any votes are seen.
BELIEF, PRIOR_DOCUMENTS = (0.8, 0.95, 0.5), 10.0


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice in the array ``words``."""

    def covered(hashes: Column) -> Column:
        # Sort window numbers by (part of the hash, number) packed in one long: equal windows meet.
        count = F.size(hashes).cast("long")
        packed = F.transform(hashes, lambda h, i: F.pmod(h, F.floor(F.lit(2**62) / count)) * count + i)
        near = let(F.sort_array(packed), lambda s: F.filter(
            s, lambda x, k: (x - F.get(s, k - 1) < count) | (F.get(s, k + 1) - x < count)))
        whole_hash = lambda x: F.get(hashes, (x % count).cast("int"))
        repeated = let(near, lambda s: F.filter(s, lambda x, k: F.coalesce(
            whole_hash(x) == whole_hash(F.get(s, k - 1)), F.lit(False)) | F.coalesce(
            whole_hash(x) == whole_hash(F.get(s, k + 1)), F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda x: x % count))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(3), x - F.get(s, k - 1))), F.lit(0).cast("long"), lambda a, b: a + b))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    counted = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))
    return F.when(F.size(words) > 3, counted).otherwise(F.lit(0)).cast("long")


def measure(text: Column) -> Column:
    """A struct of `MEASURES` (longs) of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words")))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < LEAST_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MOST_REPEATED)


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on the measures ``m``; rules abstain between their bounds."""
    words = F.greatest(m["n_words"], F.lit(1))
    symbols, repeated = m["n_symbols"] / words, m["n_repeat_words"] / words
    length, lines = m["word_chars"] / words, m["n_dup_lines"] * 100 / words
    noise = m["n_symbols"] / F.greatest(m["word_chars"], F.lit(1))
    return {
        "long_enough": _vote(m["n_words"] >= 80, m["n_words"] < LEAST_WORDS),
        "few_symbols": _vote(symbols < 0.02, symbols > 0.1),
        "mostly_text": _vote(noise < 0.005, noise > 0.03),
        "word_length": _vote(length.between(3.5, 7.5), ~length.between(2.5, 10)),
        "little_repeated": _vote(repeated < 0.15, repeated > 0.4),
        "fresh_lines": _vote(lines < 1, lines > 4),
    }


@dataclass(frozen=True)
class Accuracies:
    """Share of good documents, and P(vote is 1 | good) and P(vote is 1 | bad) of each rule that votes."""

    good: float
    rules: Mapping[str, tuple[float, float]]

    def log_odds(self, rule: str, vote: int) -> float:
        if_good, if_bad = self.rules[rule]
        return log(if_good / if_bad) if vote > 0 else log((1 - if_good) / (1 - if_bad)) if vote < 0 else 0.0

    def probability(self, own: Mapping[str, int]) -> float:
        odds = log(self.good / (1 - self.good)) + sum(self.log_odds(r, v) for r, v in own.items())
        return 1 / (1 + exp(-odds))

    def column(self, own: Mapping[str, Column]) -> Column:
        """The same probability as an expression on vote columns."""
        odds = F.lit(log(self.good / (1 - self.good)))
        for rule, vote in own.items():
            odds += F.when(vote > 0, self.log_odds(rule, 1)).when(vote < 0, self.log_odds(rule, -1)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate(patterns: Sequence[tuple[Mapping[str, int], int]], rules: Sequence[str]) -> Accuracies:
    """Accuracies from vote patterns and how many documents cast each.

    Starts from `BELIEF`: good documents seldom get a bad vote, bad ones get it from every other rule.
    That belief stays as a prior worth a few documents, and no rule may count against its own
    direction, so that "good" keeps its meaning.
    """
    share, if_good, if_bad, prior = *BELIEF, PRIOR_DOCUMENTS
    now = Accuracies(share, {r: (if_good, if_bad) for r in rules})
    for _ in range(ROUNDS):
        good = bad = 0.0
        sums = {r: [if_good * prior, prior, if_bad * prior, prior] for r in rules}
        for own, n in patterns:
            p = now.probability(own)
            good, bad = good + n * p, bad + n * (1 - p)
            for rule, vote in own.items():
                if vote:
                    for k, weight in ((0, n * p), (2, n * (1 - p))):
                        sums[rule][k] += weight * (vote > 0)
                        sums[rule][k + 1] += weight
        rates = {r: (a / b, c / d) for r, (a, b, c, d) in sums.items()}
        now = Accuracies((good + share * prior) / (good + bad + prior), {r: (max(a, c), c) for r, (a, c) in rates.items()})
    return now


def learn(measured: DataFrame) -> Accuracies:
    """Accuracies over all rows of ``measured``, which has a struct ``measures``."""
    own = votes(F.col("measures"))
    counted = measured.where(F.col("measures.n_words") > 0).groupBy(*[v.alias(r) for r, v in own.items()]).count()
    return estimate([({r: row[r] for r in own}, row["count"]) for row in counted.collect()], list(own))


def verdict(m: Column, accuracies: Accuracies) -> tuple[Column, Column]:
    """Probability that a document is good, and whether it is kept."""
    probability = accuracies.column(votes(m))
    return probability, ~base_failed(m) & (probability >= 0.5)


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its id, `MEASURES`, ``base_failed, probability, kept``."""
    measured = stored(docs.select(F.col(doc_id).alias("doc_id"), measure(F.col(text)).alias("measures")), "quality_measures")
    probability, kept = verdict(F.col("measures"), learn(measured))
    return measured.select("doc_id", "measures.*", base_failed(F.col("measures")).alias("base_failed"),
                           probability.alias("probability"), kept.alias("kept"))


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, unchanged.

    Texts are measured twice, once to learn and once to filter; that is cheaper than storing them.
    """
    measured = stored(docs.select(measure(F.col(text)).alias("measures")), "quality_measures")
    accuracies = learn(measured)
    return docs.where(let(measure(F.col(text)), lambda m: verdict(m, accuracies)[1]))
