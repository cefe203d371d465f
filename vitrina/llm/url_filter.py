"""URL filter: all glob rules at once in a bit-parallel automaton.

A rule is a glob over ``host + path``: ``*`` stands for any characters but ``/``, ``**`` for any
characters. All rules are packed into a few 64-bit words, one bit per state. For each byte of a URL
the set of active states is shifted by one and masked with the states that this byte may enter
(Shift-And); wildcard states also keep themselves. So a URL costs one pass over its bytes, however
many rules there are, and a batch of URLs is matched together, column by column.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower
case; the path follows up to ``?``, ``#`` or the end.

Odd input: a null URL, or one without ``://``, has an empty host and path and fits no rule unless the
rule fits the empty string; very long URLs are matched whole; existing columns called like the
results are replaced. The rules are a setting; the automaton of a thousand rules is about 1 MB.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs that fit ``glob``; of several that fit, the longest ``name`` wins."""

    name: str
    verdict: str
    glob: str


def site_rule(verdict: str, prefix: str) -> Rule:
    """A rule for a host with all its subdomains and the paths that start as ``prefix`` says.

    ``example.net/en/`` fits ``example.net`` and ``www.example.net`` below ``/en/``.
    """
    return Rule(prefix, verdict, f"*.{prefix}**")


class Automaton:
    """Bit masks of a list of globs; `matches` tells which of them fit each text."""

    def __init__(self, globs: Sequence[str]):
        tokens = [self._tokens(g.encode()) for g in globs]
        bits = sum(len(t) + 1 for t in tokens)
        self.words = max(1, -(-bits // 64))
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.final: list[tuple[int, np.uint64]] = []
        at = 0
        for own in tokens:
            self.start[at // 64] |= np.uint64(1 << at % 64)
            for byte, wild in own:
                if wild:  # the state before this token may stay on any byte, or on any but a slash
                    self.stay[:, at // 64] |= np.uint64(1 << at % 64)
                    if wild == 1:
                        self.stay[ord("/"), at // 64] &= ~np.uint64(1 << at % 64)
                if byte is not None:
                    at += 1
                    self.enter[byte, at // 64] |= np.uint64(1 << at % 64)
            self.final.append((at // 64, np.uint64(1 << at % 64)))
            at += 1

    @staticmethod
    def _tokens(glob: bytes) -> list[tuple[int | None, int]]:
        """(byte, 0 or 1 or 2 for no wildcard, ``*`` or ``**`` before it); the byte is None at the end."""
        tokens, stars = [], 0
        for byte in glob:
            if byte == ord("*"):
                stars += 1
            else:
                tokens.append((byte, min(stars, 2)))
                stars = 0
        return [*tokens, (None, min(stars, 2))]

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Boolean matrix: a row for each text, a column for each glob."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")  # longest first: those still running are a prefix
        longest_first = -lengths[order]
        begins = (np.cumsum(lengths) - lengths)[order]
        data = np.frombuffer(b"".join(texts), np.uint8)
        active = np.tile(self.start, (len(texts), 1))
        for at in range(int(lengths.max(initial=0))):
            running = int(np.searchsorted(longest_first, -at, "left"))
            now = active[:running]
            byte = data[begins[:running] + at]
            carry = now >> np.uint64(63)
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= carry[:, :-1]
            active[:running] = shifted & self.enter[byte] | now & self.stay[byte]
        fits = np.empty((len(texts), len(self.final)), bool)
        for k, (word, bit) in enumerate(self.final):
            fits[order, k] = active[:, word] & bit != 0
        return fits


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(df: DataFrame, url: str, rules: Sequence[Rule], otherwise: Sequence[Rule] = ()) -> DataFrame:
    """``df`` with ``host, path, rule, verdict`` for the URLs in column ``url``.

    ``rule`` is the name of the longest of ``rules`` that fits, or null. Then ``verdict`` is that of
    the first fitting rule of ``otherwise``, or `ALLOW`. Globs see ``.host/path``: with the leading
    dot, ``*.example.net/`` fits the host itself and its subdomains.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    every = [*ranked, *otherwise]
    automaton = Automaton([r.glob for r in every])

    @F.pandas_udf("int")
    def first_fit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for places in batches:
            fits = automaton.matches(places.to_list())
            fits = np.hstack([fits, np.ones((len(fits), 1), bool)])
            yield pd.Series(fits.argmax(axis=1).astype(np.int32))

    names = F.array(*[F.lit(r.name) for r in ranked], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(r.verdict) for r in every], F.lit(ALLOW))
    parts = df.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    found = parts.withColumn("_fit", first_fit(F.concat(F.lit("."), F.col("host"), F.col("path")).cast("binary")))
    return found.withColumns({"rule": F.get(names, F.col("_fit")), "verdict": F.get(verdicts, F.col("_fit"))}).drop("_fit")
