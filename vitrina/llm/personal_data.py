"""Personal data: patterns first, then a skip-chain conditional random field for what they miss.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Other mentions look
less certain: a phone number without its ``+``, a card number with a slip, the name part of an address
on its own. Each of them is a node of a random field over the document, next to the pattern finds. A
mention's own weight speaks against a label, unless a word such as "tel" or "card" stands before it.
Neighbouring nodes share a weak potential, and distant mentions share a strong one with a pattern find, or
else a mention after such a word, of the same digits or the same name (the skips). Loopy belief propagation lets them agree; mentions that end up with a label become spans of that kind. Pattern
finds always stay. The weights are fixed, so that a document has the same spans in every table.

How it scales: each document is a field of its own, so there is no shuffle. A mention has one skip at
most, so that the work is in proportion to their number. All patterns run in linear time, also over very
long texts without spaces.

Odd input: null and empty texts have no spans; existing columns called like the results are replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Log-odds that a value is personal data when nothing else speaks for it, and what a word before it adds.
ALONE, CUE = -3.0, 4.0
#: Potentials (log scale) for equal labels of repeated mentions and of neighbours, and when to stop.
SKIP, NEXT, ROUNDS, CHANGE = 4.0, 0.2, 30, 1e-3

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[\x20()./-]{0,2}[0-9])+")
_WORTH = re.compile(r"[0-9@]")
_CUE = re.compile(
    r"\b(?:(?P<phone>tel|telephone|phone|mobile|cell|fax|call|whatsapp|telefon\w{0,3}|mobil|volejte|handy|anrufen|t[ée]l[ée]phone|t[ée]l|"
    r"portable|appelez|tel[ée]fono|m[óo]vil|llame)|(?P<card>card|visa|mastercard|amex|kart[auyou]|(?:kredit)?karte|carte|tarjeta))\b", re.I)
#: How far before a mention such a word may stand, and how many digits the kinds have.
CUE_REACH, CUE_DIGITS = 30, {"phone": (7, 15), "card": (12, 19)}
_DIGITS = str.maketrans({c: None for c in " ()./-+"})

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, found from their ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and _LOCAL_END.match(text, begin - 1, begin):
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield begin, domain.end(), "email"
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """What the four patterns find, by start and then kind; each kind's spans are disjoint."""
    spans = list(emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].translate(_DIGITS)
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(m[0].translate(_DIGITS)) <= 15:
                spans.append((m.start(), m.end(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def mentions(text: str, found: list[Span]) -> list[Span]:
    """Uncertain mentions outside the pattern finds, by start: long numbers, and names from addresses."""
    taken = np.zeros(len(text) + 1, bool)
    for begin, end, _ in found:
        taken[begin:end] = True
    more = [(m.start(), m.end(), "") for m in _NUMBER.finditer(text)
            if 7 <= len(m[0].translate(_DIGITS)) <= 19 and not taken[m.start():m.end()].any()]
    names = {text[b:text.index("@", b)] for b, _, kind in found if kind == "email"}
    names = sorted(n for n in names if len(n) > 5 and re.search(r"[._0-9]", n))
    if names:
        pattern = re.compile(r"(?<![\w@.+-])(?:" + "|".join(map(re.escape, reversed(names))) + r")(?![\w@+-])")
        for begin, end, _ in more:
            taken[begin:end] = True
        more += [(m.start(), m.end(), "") for m in pattern.finditer(text) if not taken[m.start():m.end()].any()]
    return sorted(more)


def identity(text: str, span: Span) -> str:
    """What repeated mentions have in common: the last nine digits, or the name part."""
    own = text[span[0]:span[1]]
    if span[2] == "email" or not own[-1].isdigit() or re.search(r"[A-Za-z]", own):
        return own.partition("@")[0].lower()
    return own if span[2] == "ip" else own.translate(_DIGITS)[-9:]


def cue(text: str, span: Span) -> str | None:
    """The kind that the last such word before a mention speaks for, if no other number is between."""
    near = list(_CUE.finditer(text, max(0, span[0] - CUE_REACH), span[0]))
    if not near or re.search(r"[0-9\n]", text[near[-1].end():span[0]]):
        return None
    least, most = CUE_DIGITS[near[-1].lastgroup]
    return near[-1].lastgroup if least <= len(re.sub(r"[^0-9]", "", text[span[0]:span[1]])) <= most else None


def added_spans(text: str, found: list[Span]) -> list[Span]:
    """Uncertain mentions that belief propagation gives a label, with their kinds."""
    unsure = mentions(text, found)
    if not unsure:
        return []
    nodes = sorted([*found, *unsure])
    known = np.array([KINDS.index(kind) + 1 if kind else 0 for _, _, kind in nodes])
    keys = [identity(text, node) for node in nodes]
    cues = [None if known[k] else cue(text, node) for k, node in enumerate(nodes)]
    sure: dict[str, int] = {}
    for k in [*np.flatnonzero(known), *(k for k, kind in enumerate(cues) if kind)]:
        sure.setdefault(keys[k], k)
    if not any(keys[k] in sure for k in np.flatnonzero(known == 0)):
        return []  # neighbours alone are too weak
    times = Counter(keys)
    own = np.zeros((len(nodes), len(KINDS) + 1))
    for k, node in enumerate(nodes):
        if known[k]:
            own[k] = -50.0
            own[k, known[k]] = 0.0
        else:
            own[k, 1:] = ALONE / times[keys[k]]  # once for each value, however often it is mentioned
            if cues[k]:
                own[k, KINDS.index(cues[k]) + 1] += CUE
    edges = [(k, k + 1, NEXT) for k in range(len(nodes) - 1)]
    edges += [(sure[keys[k]], k, SKIP) for k in np.flatnonzero(known == 0) if sure.get(keys[k], k) != k]
    a, b = (np.array([e[side] for e in edges], int) for side in (0, 1))
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    settled = known[source] > 0
    gain = np.exp(np.tile([e[2] for e in edges], 2))[:, None] - 1
    messages, back = np.zeros((2 * len(edges), own.shape[1])), np.roll(np.arange(2 * len(edges)), len(edges))
    for _ in range(ROUNDS + len(nodes)):
        belief = own.copy()
        np.add.at(belief, target, messages)
        out = belief[source] - messages[back]
        out[settled] = own[source[settled]]  # what a pattern found is certain, however many mentions speak against it
        out = np.exp(out - out.max(axis=1, keepdims=True))
        new = np.log(out.sum(axis=1, keepdims=True) + gain * out)
        new -= new.max(axis=1, keepdims=True)
        change, messages = np.abs(new - messages).max(initial=0), (new + messages) / 2
        if change < CHANGE:
            break
    belief = own.copy()
    np.add.at(belief, target, messages)
    best = belief.argmax(axis=1)
    return [(begin, end, KINDS[best[k] - 1]) for k, (begin, end, kind) in enumerate(nodes) if not kind and best[k]]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: start, end (code points, end exclusive), kind, and whether a pattern
    found it; by start and then kind in the order of `KINDS`."""
    @F.pandas_udf("array<struct<start: bigint, end: bigint, kind: string, pattern: boolean>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = []
            for value in texts:
                found = pattern_spans(value) if value and _WORTH.search(value) else []
                more = added_spans(value, found) if value and _WORTH.search(value) else []
                every = [(*s, True) for s in found] + [(*s, False) for s in more]
                every.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append([dict(zip(("start", "end", "kind", "pattern"), s)) for s in every])
            yield pd.Series(rows, dtype=object)

    return docs.withColumn("spans", find(F.col(text)))
