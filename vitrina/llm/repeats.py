"""Repeated passages: every byte that lies in a long string which an earlier document has as well.

"Earlier" means a smaller id. Strings of `LENGTH` bytes are compared within a run-length index of the
sorted text (a Burrows-Wheeler transform by runs):

1. Each string of `LENGTH` bytes belongs to its smallest hash of `SEED` bytes. Neighbouring strings
   mostly share it and travel together as one piece of text. Equal strings have equal hashes, so they
   meet in the same bucket, wherever they come from.
2. A bucket sorts the strings of its pieces. For each it keeps the byte before it, and equal bytes in a
   row form one run; runs also end where the next string differs. A run's sample is its smallest
   document. Repetitive text has few runs for its size.
3. Streaming the pieces over the index gives each string's smallest document. If it is not the string's
   own, all its bytes are marked.

How it scales: pieces that repeat within a batch are sent once, with their places, and so are pieces
that only one document has dropped before sorting: a passage in a third of all documents costs a bucket
one piece for each batch. The number of buckets grows with the text, so that a bucket fits in a task.
Pieces and texts travel compressed. Marked ranges are joined back to the texts by id.

Odd input: null and empty texts, and texts shorter than `LENGTH`, keep all bytes; rows with a null id
are left as they are; rows that share an id count as one document, and each loses only what its own text
repeats; repeats within one document stay; very long texts are handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from vitrina.llm.common import stored
from vitrina.llm.shingles import mixed

LENGTH, SEED = 50, 12
#: Text that is cut into pieces at a time, and text whose pieces share a bucket, in bytes.
BLOCK_BYTES, BUCKET_BYTES = 4_000_000, 8_000_000
#: A bucket is searched in so many parts, one after the other, to save memory.
SHARES = 8
PARTS = {"text": np.uint8, "shares": np.int32, "sizes": np.int32, "docs": np.int64, "starts": np.int32,
         "copies": np.int32, "copy_docs": np.int64, "copy_starts": np.int32}


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number that sorts like them."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)


def _seeds(data: np.ndarray) -> np.ndarray:
    """Hash of the `SEED` bytes from each position on."""
    eight = _words(data)
    seeds = eight[:8 - SEED] * np.uint64(0x9E3779B97F4A7C15)
    seeds ^= eight[SEED - 8:]
    return mixed(seeds)


def pieces(seeds: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and smallest hash of each piece of the texts that end at ``ends``."""
    least, span, wanted = seeds, 1, LENGTH - SEED + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (wanted - span)], least[wanted - span:])
    begins = np.concatenate([[0], ends[:-1]])
    inside = np.zeros(len(least) + 1, np.int8)  # strings that do not cross the end of a text
    whole = ends - begins >= LENGTH
    np.add.at(inside, begins[whole], 1)
    np.add.at(inside, ends[whole] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    first[begins[whole]] = True
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) - starts + LENGTH, least[starts]


def _sums(seeds: np.ndarray) -> np.ndarray:
    """Sum of the seeds before each position."""
    sums = np.zeros(len(seeds) + 1, np.uint64)
    np.cumsum(seeds, out=sums[1:])
    return sums


def _identity(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each piece's bytes in their order."""
    text, places = memoryview(data), zip(starts.tolist(), (starts + sizes).tolist())
    return np.fromiter((xxh3_64_intdigest(text[begin:end]) for begin, end in places), np.uint64, len(starts))


def _checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A checksum of each range's bytes, which tells rows with the same id apart."""
    text, places = memoryview(data), zip(starts.tolist(), (starts + sizes).tolist())
    return np.fromiter((crc32(text[begin:end]) for begin, end in places), np.int64, len(starts))


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces' bytes, one after the other."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return data[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def cut(docs: np.ndarray, texts: list[bytes], buckets: int) -> Iterator[dict]:
    """The pieces of a block of texts, packed for each bucket."""
    order = np.argsort(docs, kind="stable")
    docs, texts = docs[order], [texts[k] for k in order]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    if len(data) < LENGTH:
        return
    seeds = _seeds(data)
    starts, sizes, least = pieces(seeds, ends)
    if not len(starts):
        return
    _, first, same = np.unique(_identity(data, starts, sizes), return_index=True, return_inverse=True)
    source = first[same]  # each piece's first copy, which has the smallest id
    owner = np.searchsorted(ends, starts, "right")
    places = starts - np.concatenate([[0], ends[:-1]])[owner]
    slot = (least % np.uint64(buckets * SHARES)).astype(np.int64)
    bucket, share = np.divmod(slot, SHARES)
    order, rank = np.argsort(slot, kind="stable"), np.empty(len(slot), np.int64)
    press = ZstdCompressor(level=6)
    for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        later = docs[owner[own]] != docs[owner[source[own]]]
        sent, copies = own[~later], own[later]
        rank[sent] = np.arange(len(sent))
        columns = (_gather(data, starts[sent], sizes[sent]), np.bincount(share[sent], minlength=SHARES), sizes[sent],
                   np.diff(docs[owner[sent]], prepend=0), places[sent], rank[source[copies]], docs[owner[copies]], places[copies])
        yield {"bucket": int(bucket[own[0]])} | {name: press.compress(c.astype(kind, copy=False)) for (name, kind), c in zip(PARTS.items(), columns)}


class RunIndex:
    """Run-length index of the `LENGTH`-byte strings at some places of a text; see the module's
    description. ``docs`` has the document of each place."""

    def __init__(self, data: np.ndarray, at: np.ndarray, docs: np.ndarray):
        eight = _words(data)
        keys = [eight[at + k] for k in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
        order = np.lexsort(keys[::-1])
        differs = np.zeros(len(order), bool)
        differs[:1] = True
        for key in keys:
            differs[1:] |= key[order[1:]] != key[order[:-1]]
        before = np.where(at > 0, data[at - 1], 0)[order]
        run = differs.copy()
        run[1:] |= before[1:] != before[:-1]
        self.runs = np.flatnonzero(run)
        self.bytes = before[self.runs]
        self.samples = np.minimum.reduceat(docs[order], self.runs)
        self.strings = np.flatnonzero(differs[self.runs])  # the first run of each string
        self.rows = np.empty(len(order), np.int64)
        self.rows[order] = np.arange(len(order))

    def first_documents(self) -> np.ndarray:
        """The smallest document with the string at each place."""
        run = np.searchsorted(self.runs, self.rows, "right") - 1
        return np.minimum.reduceat(self.samples, self.strings)[np.searchsorted(self.strings, run, "right") - 1]


def search(text: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, start and size of the ranges of pieces that repeat pieces of earlier documents."""
    begins, seeds = np.cumsum(sizes) - sizes, _seeds(text)
    sums = _sums(seeds)
    _, same = np.unique(_identity(text, begins, sizes), return_inverse=True)
    first = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(first, same, docs)
    later = np.flatnonzero(docs > first[same])  # whole pieces
    rest = np.flatnonzero(docs == first[same])
    # Equal strings have equal smallest hashes, so a piece whose hash is the only one of its kind is new.
    bounds = np.column_stack([begins[rest], begins[rest] + sizes[rest] - SEED + 1]).ravel()
    least = np.minimum.reduceat(np.append(seeds, np.uint64(0)), bounds)[::2]
    _, kind, count = np.unique(least, return_inverse=True, return_counts=True)
    rest = rest[count[kind] > 1]
    strings = sizes[rest] - LENGTH + 1
    owner = np.repeat(rest, strings)
    at = np.repeat(begins[rest] - (np.cumsum(strings) - strings), strings) + np.arange(strings.sum())
    # Only strings whose hash occurs twice can repeat; the index compares them byte by byte.
    hashes = sums[at + LENGTH - SEED + 1] - sums[at]
    ranked = np.argsort(hashes)
    equal = np.flatnonzero(np.diff(hashes[ranked]) == 0)
    if not len(equal):
        return later, np.zeros(len(later), np.int64), sizes[later]
    maybe = np.zeros(len(at), bool)
    maybe[ranked[equal]] = maybe[ranked[equal + 1]] = True
    at, owner = at[maybe], owner[maybe]
    hit = RunIndex(text, at, docs[owner]).first_documents() < docs[owner]
    at, owner = at[hit], owner[hit]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])
    heads = np.flatnonzero(new)
    lasts = np.append(heads[1:], len(at))[:len(heads)] - 1
    return (np.append(later, owner[heads]), np.append(np.zeros(len(later), np.int64), at[heads] - begins[owner[heads]]),
            np.append(sizes[later], at[lasts] - at[heads] + LENGTH))


def marked(batch: pd.DataFrame) -> pd.DataFrame:
    """Ranges ``(doc_id, start, end)`` that a bucket marks, each with the checksum of its bytes."""
    press, found, shares = ZstdDecompressor(), [], [[] for _ in range(SHARES)]
    for row in batch.itertuples(index=False):
        own = {name: np.frombuffer(press.decompress(getattr(row, name)), kind) for name, kind in PARTS.items()}
        text, sizes, docs, starts = own["text"], own["sizes"].astype(np.int64), np.cumsum(own["docs"]), own["starts"].astype(np.int64)
        # Copies of a piece in later documents of the same block are marked whole.
        repeated, copy = np.unique(own["copies"], return_inverse=True)
        checks = _checksums(text, (np.cumsum(sizes) - sizes)[repeated], sizes[repeated])[copy]
        found.append((own["copy_docs"], own["copy_starts"].astype(np.int64), sizes[own["copies"]], checks))
        piece = np.append(0, np.cumsum(own["shares"]))
        byte = np.append(0, np.cumsum(sizes))[piece]
        for k, kept in enumerate(shares):
            mine = slice(piece[k], piece[k + 1])
            kept.append((text[byte[k]:byte[k + 1]], sizes[mine], docs[mine], starts[mine]))
    for kept in shares:
        text, sizes, docs, starts = (np.concatenate(x) for x in zip(*kept))
        if len(sizes):
            piece, start, size = search(text, sizes, docs)
            checks = _checksums(text, (np.cumsum(sizes) - sizes)[piece] + start, size)
            found.append((docs[piece], starts[piece] + start, size, checks))
        kept.clear()
    doc, start, size, check = (np.concatenate(x) for x in zip(*found))
    return pd.DataFrame({"doc_id": doc, "start": start.astype(np.int32), "end": (start + size).astype(np.int32),
                         "bytes": check.astype(np.uint32).view(np.int32)})


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal ranges covered by the given ones."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    heads = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])) if len(starts) else np.empty(0, np.int64)
    return list(zip(starts[heads].tolist(), ends[np.append(heads[1:], len(starts))[:len(heads)] - 1].tolist()))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``(doc_id, starts, ends, checks)`` in bytes for the documents ``(doc_id long, text binary)`` with repeats."""
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first()["n"]
    buckets = 1 + total // BUCKET_BYTES

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block = np.cumsum(batch["text"].str.len()) // BLOCK_BYTES
            for _, own in batch.groupby(block.to_numpy()):
                rows = list(cut(own["doc_id"].to_numpy(), own["text"].to_list(), buckets))
                if rows:
                    yield pd.DataFrame(rows)

    sent = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInPandas(
        send, "bucket long, " + ", ".join(f"{name} binary" for name in PARTS))
    found = sent.repartition(min(buckets, 100_000), "bucket").groupBy("bucket").applyInPandas(marked, "doc_id long, start int, end int, bytes int")
    ranges = F.collect_list(F.struct("start", "end", "bytes"))
    return found.groupBy("doc_id").agg(ranges.alias("r")).select(
        "doc_id", F.col("r.start").alias("starts"), F.col("r.end").alias("ends"), F.col("r.bytes").alias("checks"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id, n_bytes, kept`` (the remaining bytes) and ``spans``, the
    removed ranges (start and end in bytes)."""
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    ranges = stored(repeated_ranges(own), "repeat_ranges")

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(ZstdCompressor(level=3).compress)

    @F.pandas_udf("struct<kept: binary, spans: array<struct<start: bigint, end: bigint>>>")
    def remove(texts: pd.Series, starts: pd.Series, ends: pd.Series, checks: pd.Series) -> pd.DataFrame:
        press, rows = ZstdDecompressor(), []
        for packed, begin, end, check in zip(texts, starts, ends, checks):
            value, spans = press.decompress(packed), []
            if begin is not None:
                own = _checksums(np.frombuffer(value, np.uint8), begin, end - begin) == check.view(np.uint32)
                spans = merged(begin[own], end[own])
            kept, done = [], 0
            for a, b in spans:
                kept.append(value[done:a])
                done = b
            rows.append((b"".join([*kept, value[done:]]), [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(rows, columns=["kept", "spans"])

    packed = own.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), pack("text").alias("text"))
    joined = packed.join(ranges, "doc_id", "left").withColumn("r", remove("text", "starts", "ends", "checks"))
    return joined.select("doc_id", "n_bytes", "r.kept", "r.spans")
