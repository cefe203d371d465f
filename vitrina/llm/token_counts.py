"""Token counts from a tokenizer compiled to a finite-state transducer.

The tokenizer is a byte-pair encoding with word ends (vocabulary and merges in the ``tokenizers`` JSON
format). It is compiled to a deterministic transducer: reading one character leads from a state to the
next and emits a number of tokens. The number may be negative, when a character lets earlier tokens merge.
The sum over a text is its token count, without building any token.

A state knows what later characters can depend on: the end of the word read so far that a longer token
could still cover, and, for each place in it where such a token could start, the token before that place
and the count up to there. Two tokens may stand side by side exactly if no merge across their seam comes
before the merges that built them, so the last token at each place follows from the earlier ones. States
and transitions are built when first needed, as regular-expression engines do, and dropped when there are
too many. The counts of whole words are remembered apart from them: words that keep coming stay.

Texts are read in pieces of bounded length. White space leads every state to the start, so a piece's
effect on all states is small: the characters up to its first white space, the tokens after it, and the
state at the end. Such maps compose associatively, and a scan over a text's pieces gives its count.

Odd input: a null text is an empty one and has no tokens; an empty table stays empty; an existing column
called like the result is replaced. Strings of special tokens inside a text count as one token each.
"""

from __future__ import annotations

import gc
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 1 << 16
#: States remembered in one Python worker, and half the words.
REMEMBERED = 250_000
SPACE = re.compile("[ \t-\r\x85\xa0  -     　]+")
KINDS = {"L": "letter", "N": "number"}
#: How the tokenizer splits texts into words: these endings, runs of letters, single digits, runs of other characters.
ENDINGS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORDS = "|".join((*ENDINGS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"))
WORD_END, NEVER = "</w>", 1 << 30
#: Added to the last character of a word, which has tokens of its own.
LAST = 0x1000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


@lru_cache(1 << 16)
def kind_of(char: str) -> str:
    return " " if SPACE.match(char) else KINDS.get(unicodedata.category(char)[0], "other")


class Merges:
    """Which tokens exist and which may follow each other inside a word."""

    def __init__(self, merges: list[list[str]]) -> None:
        def letters(piece: str) -> str:
            if not piece.endswith(WORD_END):
                return piece
            return piece[:-5] + chr(ord(piece[-5]) + LAST)

        self.rank = {(letters(a), letters(b)): rank for rank, (a, b) in enumerate(merges)}
        self.made = {a + b: (a, b) for a, b in self.rank}
        self.edges: dict[tuple[str, bool], list[tuple[str, int]]] = {}
        self.apart = lru_cache(1 << 18)(lambda left, right: self.crossing(left, right) is None)
        self.tokens = {chr(ord(c) + shift) for c in byte_letters() for shift in (0, LAST)}
        for token, pair in self.made.items():
            if self.tokens.issuperset(pair) and self.crossing(*pair) == pair:
                self.tokens.add(token)
        self.begun = {token[:k] for token in self.tokens for k in range(len(token))}

    def edge(self, token: str, right: bool) -> list[tuple[str, int]]:
        """The tokens that held the last (or first) character of ``token`` while it was built, each with the merge that ended it."""
        if (token, right) not in self.edges:
            steps = [(token, NEVER)]
            if token in self.made:
                pair = self.made[token]
                *inner, (outer, _) = self.edge(pair[right], right)
                steps = [*inner, (outer, self.rank[pair]), *steps]
            self.edges[token, right] = steps
        return self.edges[token, right]

    def crossing(self, left: str, right: str) -> tuple[str, str] | None:
        """The first merge across the seam of two tokens, if their characters are encoded together."""
        lefts, rights = iter(self.edge(left, True)), iter(self.edge(right, False))
        (a, a_ends), (b, b_ends) = next(lefts), next(rights)
        while True:
            here = self.rank.get((a, b), NEVER)
            if here < a_ends and here <= b_ends:  # equal pairs merge from left to right
                return a, b
            if a_ends == b_ends == NEVER:
                return None
            step_left, step_right = a_ends <= b_ends, b_ends <= a_ends
            if step_left:
                a, a_ends = next(lefts)
            if step_right:
                b, b_ends = next(rights)


class Word(NamedTuple):
    """The part of a word that later characters can still change, without its last byte."""

    end: str = ""
    #: For each place in `end`: the token before it and the count there, relative to the word's count.
    places: tuple = ((None, 0),)


class State(dict):
    """Next state and emitted tokens by character."""

    __slots__ = ("transducer", "kind", "word", "last")

    def __missing__(self, char: str) -> tuple[State, int]:
        found = self[char] = self.transducer.step(self, char)
        return found


def read(state: State, text: str) -> tuple[State, int]:
    """The state after ``text`` and the tokens emitted on the way."""
    tokens = 0
    for char in text:
        state, emitted = state[char]
        tokens += emitted
    return state, tokens


class Runs(dict):
    """Tokens of texts without white space; remembered, since most words come again.

    Words are first looked up among the earlier ones, so that `age` drops only those not met since the last time.
    """

    def __init__(self, start: State) -> None:
        self.start, self.earlier = start, {}

    def __missing__(self, text: str) -> int:
        tokens = self.earlier.get(text)
        if tokens is None:
            tokens = read(self.start, text + " ")[1]
        self[text] = tokens
        return tokens

    def age(self) -> None:
        self.earlier = dict(self)
        self.clear()


class StateMap(NamedTuple):
    """What reading a piece of text does to any state.

    The state first reads `head`. If the piece holds white space, `end` is the state after it, whatever
    the first one was, and `tokens` were emitted after the head.
    """

    head: str
    tokens: int
    end: State | None


class Transducer:
    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if WORDS not in json.dumps(spec["pre_tokenizer"]).encode().decode("unicode_escape") or (
                spec["model"].get("end_of_word_suffix") != WORD_END):
            raise ValueError(f"{path} doesn't split words as this module does")
        self.merges, self.letters = Merges(spec["model"]["merges"]), byte_letters()
        special = [re.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.states: dict[tuple, State] = {}
        self.start = self.state("start", Word(), "")
        self.runs = Runs(self.start)

    def forget(self) -> None:
        """Drop all states but the start."""
        for state in self.states.values():
            state.clear()  # states refer to each other, which would keep them in memory
        self.states = {("start", Word(), ""): self.start}

    def state(self, kind: str, word: Word, last: str) -> State:
        key = kind, word, last
        if key not in self.states:
            new = self.states[key] = State()
            new.transducer, new.kind, new.word, new.last = self, *key
        return self.states[key]

    # ------------------------------------------------------------ transitions

    def last_token(self, word: Word, letter: str) -> tuple[str, int]:
        """The last token of the word with one more byte, and by how much the token count grows."""
        end, tokens, apart = word.end + letter, self.merges.tokens, self.merges.apart
        for start, place in enumerate(word.places):  # exactly one token fits
            if place and (token := end[start:]) in tokens and (place[0] is None or apart(place[0], token)):
                return token, place[1] + 1
        raise AssertionError(f"no token ends {end!r}")

    def push(self, word: Word, letter: str) -> tuple[Word, int]:
        token, grown = self.last_token(word, letter)
        end, places, begun = word.end + letter, [], self.merges.begun
        for start, place in enumerate((*word.places, (token, grown))):
            if end[start:] in begun:
                places.append(place and (place[0], place[1] - grown))
            elif places:
                places.append(None)
        return Word(end[len(end) + 1 - len(places):], tuple(places)), grown

    def extend(self, kind: str, word: Word, last: str, text: str) -> tuple[State, int]:
        emitted = 0
        for byte in text.encode():
            if last:
                word, grown = self.push(word, last)
                emitted += grown
            last = self.letters[byte]
        return self.state(kind, word, last), emitted

    def step(self, state: State, char: str) -> tuple[State, int]:
        """Next state and emitted tokens, computed once for each state and character."""
        kind = kind_of(char)
        if state.kind == "start":
            if kind == " ":
                return state, 0
            if char == "'":
                return self.state("quote", Word(), char), 0
            found, emitted = self.extend(kind, Word(), "", char)
            return (found, emitted) if kind != "number" else (self.start, emitted + found[" "][1])
        if state.kind == "quote":
            read = state.last + char
            if read in ENDINGS:
                found, emitted = self.extend("other", Word(), "", read)
                return self.start, emitted + found[" "][1]
            if any(ending.startswith(read) for ending in ENDINGS):
                return self.state("quote", Word(), read), 0
            found, emitted = self.extend("other", Word(), "", "'")
            for later in read[1:]:
                found, more = found[later]
                emitted += more
            return found, emitted
        if kind == state.kind:
            return self.extend(kind, state.word, state.last, char)
        _, closing = self.last_token(state.word, chr(ord(state.last) + LAST))
        found, emitted = self.start[char]
        return found, closing + emitted

    # ------------------------------------------------------------ texts

    def state_map(self, piece: str) -> StateMap:
        head, *runs = SPACE.split(piece)
        if not runs:
            return StateMap(head, 0, None)
        end, tokens = read(self.start, runs.pop())
        return StateMap(head, tokens + sum(map(self.runs.__getitem__, runs)), end)

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """The map of two pieces that follow each other; associative."""
        if first.end is None:
            return second._replace(head=first.head + second.head)
        end, tokens = read(first.end, second.head)
        if second.end is not None:
            end, tokens = second.end, tokens + end[" "][1] + second.tokens
        return StateMap(first.head, first.tokens + tokens, end)

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if len(self.states) > REMEMBERED:
            self.forget()
        if len(self.runs) > REMEMBERED:
            self.runs.age()
        parts = self.special.split(text)
        tokens = len(parts) - 1
        for part in parts:
            # A capital sigma has one small form here, wherever it stands.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            pieces = (part[k:k + PIECE] for k in range(0, len(part), PIECE))
            whole = reduce(self.compose, map(self.state_map, pieces), StateMap("", 0, self.start))
            tokens += whole.tokens + whole.end[" "][1]
        return tokens


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The compiled tokenizer of a file, one for each Python worker."""
    return Transducer(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text; ``tokenizer`` is the path of its JSON file on every worker."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compiled = transducer(tokenizer)
        for texts in batches:
            gc.disable()  # looking through the many lasting states again and again would cost a quarter of the time
            try:
                counts = texts.map(compiled.count).astype("int64")
            finally:
                gc.enable()
            yield counts

    return count(F.coalesce(text, F.lit("")))


def with_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of column ``text``."""
    return docs.withColumn(name, token_count(F.col(f"`{text}`"), tokenizer))
