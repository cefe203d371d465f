"""Shared beginnings of conversations, as a trie of turns.

A node stands for a sequence of turns that at least one conversation begins with. Training on a trie
instead of on every conversation reads each shared turn once.

The turns of a conversation are laid out in rows of eight columns, one turn id in each. One SQL
``ROLLUP`` over these columns forms every prefix at once, and ``grouping_id`` tells how long it is. A
conversation of more turns has further rows; they are also grouped by the node at which the row before
ended, known by a fingerprint of all turns up to there. So no step repeats for each turn or row.

The smallest conversation of a node names it, together with its depth. Every node has one such owner,
which turns sums over a subtree into sums over a node's conversations: each brings what it owns. A
second rollup adds them up.

Nothing gathers a whole group: common beginnings are aggregated before they are shuffled, the turns of a
long conversation are numbered in spans of turn numbers, and lists of conversations are hashed as a stream.
Rows of one conversation with turn numbers within one span, repeats included, share a task.

Odd input: turns without a conversation id are ignored; turns without a number come first, and turns with
equal numbers follow by a checksum of their content; a null role or text is an empty one; repeated rows are
repeated turns; an empty table gives no nodes; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import stored, word_count

#: Turns in one row, and range of turn numbers that is sorted at once.
WIDTH, SPAN = 8, 1024
#: Range of conversation ids that is joined into one string.
LIST = 1 << 16
TURNS = [f"turn_{k}" for k in range(WIDTH)]
KEY = ["key_1", "key_2"]


def identified(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, content, words``: turns with a checksum of role and text instead of these."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.length(role), F.lit(":"), role, text))
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.unhex(content).alias("content"), word_count(text).alias("words"))


def numbered(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``position`` in the conversation, from 0, instead of ``turn``."""
    spans = turns.withColumn("_span", F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62))))
    earlier = Window.partitionBy("conv_id").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.groupBy("conv_id", "_span").count().select(
        "conv_id", "_span", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("conv_id", "_span").orderBy(F.asc_nulls_first("turn"), "content")
    placed = spans.join(starts, ["conv_id", "_span"]).withColumn("position", F.col("_start") + F.row_number().over(inside) - 1)
    return placed.drop("turn", "_span", "_start")


def _mark(position: Column, content: Column) -> list[Column]:
    """128 bits for a turn at its place; those of a sequence are combined with exclusive or."""
    place = position.cast("long")
    return [F.xxhash64(place, content), F.xxhash64(content, place, F.lit("second half"))]


def rows_of_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation in rows of `WIDTH` turns, with the fingerprint of all turns before the row."""
    place, position = F.col("position") % WIDTH, F.col("position")
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    turns = turns.select("conv_id", "position", "content", "words").unionByName(every, allowMissingColumns=True)
    rows = turns.groupBy("conv_id", F.coalesce(F.floor(position / WIDTH), F.lit(0)).alias("row")).agg(
        *[F.max(F.when(place == k, F.col("content"))).alias(c) for k, c in enumerate(TURNS)],
        F.array(*[F.coalesce(F.max(F.when(place == k, F.col("words"))), F.lit(0)) for k in range(WIDTH)]).alias("words"),
        *[F.coalesce(F.bit_xor(F.when(position.isNotNull(), m)), F.lit(0)).alias(f"own_{k}")
          for k, m in zip(KEY, _mark(position, F.col("content")))],
        F.coalesce(F.sum("words"), F.lit(0)).alias("row_words"), F.count("position").alias("turns"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "*", *[F.coalesce(F.bit_xor(f"own_{k}").over(before), F.lit(0)).alias(k) for k in KEY],
        F.coalesce(F.sum("row_words").over(before), F.lit(0)).alias("words_before"),
        F.sum("row_words").over(whole).alias("all_words"), F.sum("turns").over(whole).alias("length"))


def prefixes(rows: DataFrame, results: str) -> DataFrame:
    """One row for each distinct prefix: its depth, its key, that of its parent, and the given aggregates.

    `last_words` and `words_before` are the words of its last turn and of the turns before that.
    """
    found = rows.sparkSession.sql(f"""
        SELECT *, row * {WIDTH} + columns AS depth FROM (
          SELECT row, {", ".join(KEY + TURNS)}, {WIDTH} - bit_count(grouping_id()) AS columns,
            any_value(words) AS words, any_value(words_before) AS words_before, min(conv_id) AS conv_id, {results}
          FROM {{rows}} GROUP BY row, {", ".join(KEY)}, ROLLUP({", ".join(TURNS)}))
        WHERE CASE WHEN columns = 0 THEN row = 0 ELSE array({", ".join(TURNS)})[columns - 1] IS NOT NULL END""", rows=rows)
    words, columns = F.col("words"), F.col("columns")
    marks = [_mark(F.col("row") * WIDTH + k, F.col(c)) for k, c in enumerate(TURNS)]

    def key(half: int, size: Column) -> Column:
        value = F.col(KEY[half])
        for k, mark in enumerate(marks):
            value = value.bitwiseXOR(F.when(size > k, mark[half]).otherwise(F.lit(0)))
        return value

    kept = [c for c in found.columns if c not in ("row", "columns", "words", "words_before", *KEY, *TURNS)]
    return found.select(
        *kept, *[key(half, columns).alias(k) for half, k in enumerate(KEY)],
        *[F.when(F.col("depth") > 0, key(half, columns - 1)).alias(f"parent_{k}") for half, k in enumerate(KEY)],
        F.when(columns > 0, F.get(words, columns - 1)).otherwise(0).alias("last_words"),
        (F.col("words_before") + F.aggregate(F.slice(words, 1, F.greatest(columns - 1, F.lit(0))), F.lit(0).cast("long"), lambda a, w: a + w)
         ).alias("words_before"))


def hashed_lists(ends: DataFrame) -> DataFrame:
    """For each key, the SHA-256 of its conversation ids in ascending order, joined by commas."""
    parts = ends.groupBy(*KEY, F.floor(F.col("conv_id") / LIST).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch[k] for k in KEY], batch["ids"]):
                if key == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = key, sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(*current, digest.hexdigest())], columns=[*KEY, "ends_sha256"])

    ordered = parts.repartition(*KEY).sortWithinPartitions(*KEY, "part")
    return ordered.mapInPandas(hashed, ", ".join(f"{k} long" for k in KEY) + ", ends_sha256 string")


def trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of conversations given as ``conv_id, position, content, words`` (see `numbered`).

    ``conversations`` lists all ids, so that those without turns count at the root, at depth 0. Positions
    must be 0, 1, … in each conversation. A node's name is ``conv_id`` and ``depth``, its parent's
    ``parent_conv_id`` and one less. ``n_convs`` conversations begin with it, ``n_children`` turns follow it,
    its subtree has ``n_leaves`` ends without children, and ``saved_words`` are the words of the subtree that
    needn't be read again. ``ends_sha256`` is a checksum of the conversations that end at the node.
    """
    rows = stored(rows_of_turns(turns, conversations), "prefix_rows")
    owned = prefixes(rows, "max(length) AS longest").groupBy("conv_id").agg(
        F.sum("last_words").alias("owned_words"), F.count_if(F.col("longest") == F.col("depth")).alias("owned_leaves"))
    brought = rows.join(owned, "conv_id", "left").fillna(0, ["owned_words", "owned_leaves"])
    nodes = stored(prefixes(brought, """count(*) AS n_convs, sum(owned_leaves) AS n_leaves, sum(all_words) AS all_words,
        sum(owned_words) AS owned_words, min_by(all_words - owned_words, conv_id) AS shared_words"""), "prefix_nodes")
    read = F.col("all_words") - F.col("n_convs") * F.col("words_before")
    needed = F.col("owned_words") + F.col("shared_words") - F.col("words_before")
    parents = nodes.select(*[F.col(k).alias(f"parent_{k}") for k in KEY], F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy(*[F.col(f"parent_{k}").alias(k) for k in KEY]).agg(F.count(F.lit(1)).alias("n_children"))
    last = F.col("length") <= (F.col("row") + 1) * WIDTH
    ends = hashed_lists(rows.where(last).select("conv_id", *[F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(k) for k in KEY]))
    joined = nodes.join(parents, [f"parent_{k}" for k in KEY], "left").join(children, KEY, "left").join(ends, KEY, "left")
    return joined.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", (read - needed).alias("saved_words"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of conversations given as ``conv_id, turn, role, text``; see `trie` for the columns."""
    return trie(numbered(identified(turns)), turns.select("conv_id"))
