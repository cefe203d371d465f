"""Benchmark decontamination with suffix arrays over the training text.

A shard of training documents becomes one array of word numbers; its suffixes are sorted, and every
suffix of every benchmark item is looked up by binary search. Neighbouring finds of the same passage
join into the longest verbatim match, with its place in the document. Matches of at least ``length``
words count; an item with fewer words counts when it occurs whole.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.

How it scales: documents are read once and never shuffled; each Arrow batch is a shard with its own
suffix array. Words that no item has end a match, so only stretches of at least ``length`` item words
are sorted. Items with the same words are looked up as one. The items are searched in blocks of `BLOCK_BYTES`:
one block at a time passes through the driver to the tasks, and the documents with its matches are stored before
the next one, so that neither memory nor the plan grows with the number of items.

Odd input: null texts and texts without words match nothing; items with null or wordless texts occur
nowhere; repeated items are found under each of their ids, and items without an id under null; an empty table
of items leaves every document clean; existing columns called like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import stored

LENGTH = 10
BLOCK_BYTES = 16_000_000
MATCHES = "array<struct<item_id: string, start: bigint, words: bigint>>"
FOUND = f"struct<n_words: bigint, matches: {MATCHES}, item_ids: array<string>>"

#: Lower-cases A-Z and turns ASCII characters that are no letters or digits into spaces.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class Items:
    """The windows of a block of benchmark items, ready to be looked up in sorted suffixes.

    Each item is a text with the ids of all items that have its words.
    """

    def __init__(self, items: Sequence[tuple[list[str | None], bytes]], length: int = LENGTH):
        self.length, self.numbers, self.names = length, {}, [names for names, _ in items]
        windows, sizes, owners, places = [], [], [], []
        for owner, (_, text) in enumerate(items):
            own = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(own) - length + 1) if own else 0):
                window = own[at:at + length]
                windows.append(window + [0] * (length - len(window)))
                sizes.append(len(window))
                owners.append(owner)
                places.append(at)
        self.sizes, self.owners, self.places = (np.array(x, np.int64) for x in (sizes, owners, places))
        low = np.array(windows, np.int64).reshape(-1, length)
        high = np.where(np.arange(length) < self.sizes[:, None], low, 2**31 - 1)
        self.low, self.high = self._keys(low), self._keys(high)
        self.shortest = min(sizes, default=length)

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings that sort alike."""
        return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * self.length}").ravel()

    def search(self, texts: Sequence[bytes | None]) -> tuple[np.ndarray, list[list[dict]]]:
        """Number of words, and longest matches in order, of each text of a shard."""
        numbered, number = [], self.numbers.get
        for text in texts:
            words = words_of(text) if text else []
            numbered.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
        counts = np.fromiter(map(len, numbered), np.int64, len(numbered))
        found: list[list[dict]] = [[] for _ in texts]
        if not len(self.low) or not counts.sum():
            return counts, found
        gap = np.zeros(self.length, np.int64)  # no match reaches into the next document
        line = np.concatenate([x for own in numbered for x in (own, gap)])
        begins = np.cumsum(counts + self.length) - counts - self.length
        unknown = np.concatenate([[0], np.cumsum(line == 0)])
        suffixes = np.flatnonzero(unknown[self.shortest:] == unknown[:-self.shortest])
        keys = self._keys(line[np.minimum(suffixes[:, None] + np.arange(self.length), len(line) - 1)])
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        left, right = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        times = np.maximum(right - left, 0)
        window = np.repeat(np.arange(len(times)), times)
        at = suffixes[np.repeat(left - (np.cumsum(times) - times), times) + np.arange(times.sum())]
        # Windows of one item that follow each other in item and document alike form one match.
        shift = at - self.places[window]
        order = np.lexsort((at, shift, self.owners[window]))
        at, window, shift = at[order], window[order], shift[order]
        owner = self.owners[window]
        first = np.ones(len(at), bool)
        first[1:] = (owner[1:] != owner[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)
        heads = np.flatnonzero(first)
        lasts = np.append(heads[1:], len(at))[:len(heads)] - 1
        docs = np.searchsorted(begins, at[heads], "right") - 1
        for doc, head, last in zip(docs.tolist(), heads.tolist(), lasts.tolist()):
            size = at[last] + self.sizes[window[last]] - at[head]
            found[doc].append({"owner": int(owner[head]), "start": int(at[head] - begins[doc]), "words": int(size)})
        return counts, found

    def described(self, texts: Sequence[bytes | None]) -> pd.DataFrame:
        """The columns of `FOUND` for each text."""
        counts, found = self.search(texts)
        ids = [[name for owner in sorted({m["owner"] for m in own}) for name in self.names[owner]] for own in found]
        matches = [sorted(({"item_id": self.names[m["owner"]][0], "start": m["start"], "words": m["words"]} for m in own),
                          key=lambda m: (m["start"], m["item_id"] or "")) for own in found]
        return pd.DataFrame({"n_words": counts, "matches": matches, "item_ids": ids})


def distinct_items(items: DataFrame) -> DataFrame:
    """``(text, item_ids)``: each sequence of words once, with the ids of its items, null first."""
    @F.pandas_udf("binary")
    def folded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: b" ".join(words_of(text)))

    named = items.where("text IS NOT NULL").select(folded(F.col("text").cast("binary")).alias("text"), F.col("item_id").cast("string"))
    ids = F.array_sort(F.collect_set(F.coalesce(F.concat(F.lit("="), "item_id"), F.lit(""))))
    return named.where(F.octet_length("text") > 0).groupBy("text").agg(ids.alias("item_ids"))


def blocks(items: DataFrame, length: int) -> Iterator[Items]:
    """The items ``(item_id, text)`` in blocks of bounded size, one after the other."""
    own, size = [], 0
    for row in distinct_items(items).toLocalIterator():
        text, names = bytes(row["text"]), [name[1:] if name else None for name in row["item_ids"]]
        more = len(text) + sum(len(name or "") for name in names)
        if own and size + more > BLOCK_BYTES:
            yield Items(own, length)
            own, size = [], 0
        own.append((names, text))
        size += more
    yield Items(own, length)


def _searched(text: Column, items: Items) -> Column:
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield items.described(texts.to_list())

    return search(text.cast("binary"))


def find_matches(docs: DataFrame, items: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_words``, ``matches`` (item, first word from 0, number of words) and ``item_ids``.

    A match of several items with the same words stands once, under the first id; ``item_ids`` has all.
    """
    found, none = None, {"matches": F.array().cast(MATCHES), "item_ids": F.array().cast("array<string>")}
    for block in blocks(items, length):
        earlier = docs.withColumns(none) if found is None else stored(found, "benchmark_matches")
        searched = earlier.withColumn("_found", _searched(F.col(text), block))
        found = searched.withColumns({"n_words": F.col("_found.n_words")} | {c: F.concat(c, f"_found.{c}") for c in none}).drop("_found")
    return found


def words_hit(matches: Column) -> Column:
    """How many words of a document lie in any of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(spans, start, lambda s, m: F.struct(
        F.greatest(s["end"], m["b"]).alias("end"),
        (s["hit"] + F.greatest(F.lit(0).cast("long"), m["b"] - F.greatest(s["end"], m["a"]))).alias("hit")), lambda s: s["hit"])


def clean_documents(docs: DataFrame, items: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` without any match, unchanged."""
    clean = None
    for block in blocks(items, length):
        left = docs if clean is None else stored(clean, "clean_documents")
        clean = left.where(F.size(_searched(F.col(text), block)["matches"]) == 0)
    return clean
