"""Language identification by rank-order profiles.

A profile lists the most frequent letter sequences (one to three characters, word edges included) in
order of frequency. A document's own profile is compared with each language's: every sequence adds
how far it is out of place, and one that the language lacks adds the full length. The nearest
language wins; of equals, the first in code point order.

Profiles are counted over all training rows: each Arrow batch sends its counts, which are added up
per language and sequence. Prediction needs no shuffle; the profiles are a few thousand numbers for
each language.

Odd input: a null text, or one without letters, is ``und`` with score 0, as is every text when there
is nothing to learn from; texts are read whole; training rows without a language or text are left out;
existing columns called like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: How many sequences a profile lists.
LENGTH = 400


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def sequences(text: str) -> np.ndarray:
    """Codes of all sequences of one to three characters; 0 stands for a word's edge within them."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    edged = np.zeros(len(points) + 2, np.uint64)
    edged[1:-1] = np.where(letter, points, 0)
    keep = np.ones(len(edged), bool)
    keep[1:] = (edged[1:] != 0) | (edged[:-1] != 0)
    c = edged[keep]
    step, two, three = np.uint64(21), np.uint64(1 << 62), np.uint64(1 << 63)
    pairs = c[:-1] << step | c[1:]
    triples = (pairs[:-1] << step | c[2:])[c[1:-1] != 0]
    return np.concatenate([c[c != 0], pairs | two, triples | three])


def ranked(text: str, length: int = LENGTH) -> np.ndarray:
    """The document's profile: codes by falling frequency, equals by code."""
    codes, counts = np.unique(sequences(text), return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:length]]


def learn(rows: DataFrame, length: int = LENGTH) -> dict[str, list[int]]:
    """Profiles of the languages of ``rows (text, lang)``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                codes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
                for k in range(0, len(texts), 200):
                    more, times = np.unique(sequences("\n".join(texts.iloc[k:k + 200])), return_counts=True)
                    codes, place = np.unique(np.concatenate([codes, more]), return_inverse=True)
                    counts = np.bincount(place, np.concatenate([counts, times])).astype(np.int64)
                yield pd.DataFrame({"lang": lang, "code": codes.view(np.int64), "n": counts})

    known = rows.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counted = known.mapInPandas(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counted.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= length)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():  # `length` rows for each language
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


class Profiles:
    """The places of all listed sequences in every language, for lookups by code."""

    def __init__(self, profiles: dict[str, list[int]], length: int = LENGTH):
        self.length, self.langs = length, sorted(profiles)
        self.codes = np.unique(np.array([c for own in profiles.values() for c in own], np.int64).view(np.uint64))
        self.places = np.full((len(self.codes) + 1, len(self.langs)), -1, np.int64)
        for k, lang in enumerate(self.langs):
            own = np.array(profiles[lang], np.int64).view(np.uint64)
            self.places[np.searchsorted(self.codes, own), k] = np.arange(len(own))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score: 1 for an equal profile, 0 for nothing in common."""
        own = ranked(text, self.length) if text and self.langs else ()
        if not len(own) or len(own) == 1 and own[0] == 1 << 62:  # nothing but a word's edges
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, own)
        at[self.codes[np.minimum(at, len(self.codes) - 1)] != own] = len(self.codes)
        places = self.places[at]
        off = np.where(places < 0, self.length, np.abs(places - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(off.argmin())
        return self.langs[best], float(1 - off[best] / (self.length * len(own)))


def predict(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``."""
    known = Profiles(profiles)

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([known.nearest(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_nearest", nearest(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_nearest.lang_pred"), "score": F.col("_nearest.score")}).drop("_nearest")
