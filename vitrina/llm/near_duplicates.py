"""Near-duplicate documents by a chosen-path similarity join.

A document is its set of word shingles; two documents are linked when their sets overlap by at least
``threshold`` (intersection over union). To find links without comparing all pairs, several trees
branch the documents: each branch picks a random order of all shingles and follows the document's
first shingle in that order, so that similar documents mostly take the same branch. A node that is
small enough is compared exhaustively on full sets; a larger one branches again, twice, by orders that
depend on the path. Within a node, documents are first compared by their first shingles in `TOKENS`
orders; those with at least `LIKELY` equal ones form a cluster, which is compared on full sets (a link
at 0.8 has fewer with probability 1e-5). Two sets at the threshold t share a first branch with probability t, so all of
`TREES` trees miss them with probability (1 - t) ** TREES: 3e-7 at 0.85, 3e-6 at 0.8.

How it scales: documents with equal sets are one row from the start, however many copies there are.
Branching moves ids and a few tokens; nodes of one document drop out, and nodes or clusters with the
same members are compared once. Full sets travel only to the clusters that compare them. A node is compared within one
task only up to `NODE_SHINGLES`. Groups that stay larger after `LEVELS` branchings, such as pages of one
template, are first compared in parts, each with the group's first document. That joins most close
copies. Then their documents meet once more at each of their rarest shingles: two sets that overlap
enough always share one of those. Shingles whose documents are joined already are left out; where one has
too many documents for a task, those outside its largest component are compared with all others, block
against block. Links within a node leave it as one row per document. Components come from label propagation.

Odd input: null, empty and blank texts have no shingles and are linked with nothing; rows with a null
id are left alone; rows that share an id share its component; very long texts are compared whole;
existing columns called like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from vitrina.llm.common import stored
from vitrina.llm.shingles import mixed, shingle_set
from vitrina.operators.graph import connected_components

WORDS, THRESHOLD = 5, 0.8
TREES, LEVELS, TOKENS = 8, 5, 24
LIKELY = 10
NODE_SHINGLES, LEAST_WEIGHT = 1_000_000, 100
#: Shingles are counted by so many hash values to tell rare ones from common ones.
COUNTERS = 1 << 18
_ORDERS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64))


def set_digest(shingles: np.ndarray) -> bytes | None:
    return xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def fingerprint(text: Column, words: int) -> Column:
    """Struct of the set's size, its digest, and its first shingle in each of `TOKENS` orders."""

    @F.pandas_udf("struct<n_shingles: bigint, digest: binary, tokens: array<bigint>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                own = shingle_set(value, words)
                tokens = [mixed(own ^ order).min() for order in _ORDERS] if len(own) else []
                rows.append((len(own), set_digest(own), np.array(tokens, np.uint64).view(np.int64)))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "tokens"])

    return of(text.cast("binary"))


def branch(classes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Nodes to compare: ``(path, doc_id)`` from ``classes (doc_id, n_shingles, tokens)``; and the
    ``doc_id`` of documents in nodes that were cut into parts, if there are any."""
    first = F.transform(F.slice("tokens", 1, TREES), lambda token, tree: F.xxhash64(tree, token))
    rows = classes.select("doc_id", "n_shingles", F.explode(first).alias("path"))
    leaves, crowded = [], None
    for level in range(LEVELS + 1):
        nodes = stored(rows.groupBy("path").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.greatest("n_shingles", F.lit(LEAST_WEIGHT))).alias("weight"), F.min("doc_id").alias("first_id"),
            F.bit_xor(F.xxhash64("doc_id")).alias("members")).where("n > 1"), "duplicate_nodes")
        small = nodes.where(F.col("weight") <= NODE_SHINGLES).groupBy("n", "members").agg(F.min("path").alias("path"))
        leaves.append(rows.join(small.select("path"), "path").select("path", "doc_id"))
        large = nodes.where(F.col("weight") > NODE_SHINGLES).select("path", "weight", "first_id")
        if large.isEmpty():
            break
        rows = rows.join(large, "path")
        if level == LEVELS:
            crowded = rows.select("doc_id").distinct()
            parts = F.ceil(F.col("weight") * 2 / NODE_SHINGLES).cast("int")
            own = F.array(F.pmod(F.xxhash64("path", "doc_id"), parts).cast("int"))
            part = F.explode(F.when(F.col("doc_id") == F.col("first_id"), F.sequence(F.lit(0), parts - 1)).otherwise(own))
            leaves.append(rows.withColumn("_part", part).select(F.xxhash64("path", "_part").alias("path"), "doc_id"))
            break
        children = F.transform(F.array(F.lit(0), F.lit(1)), lambda k: F.xxhash64(
            "path", k, F.get("tokens", F.pmod(F.xxhash64("path", k), F.lit(TOKENS)).cast("int"))))
        with_tokens = rows.select("path", "doc_id").join(classes, "doc_id")
        rows = stored(with_tokens.select("doc_id", "n_shingles", F.explode(children).alias("path")), "duplicate_branches")
    every = leaves[0]
    for more in leaves[1:]:
        every = every.union(more)
    return every, crowded


def rarest(shingles: np.ndarray, counts: np.ndarray, threshold: float) -> np.ndarray:
    """The rarest shingles of a set, so many that each set that overlaps enough has one of them among
    its own rarest."""
    needed = -(-round(threshold * 1000) * len(shingles) // 1000)
    order = np.lexsort((shingles, counts[shingles % np.uint64(COUNTERS)]))
    return shingles[order[:len(shingles) - needed + 1]]


def meet_at_rarest(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """Nodes ``(path, doc_id)`` in which all pairs of ``docs (doc_id, text, component)`` meet that
    overlap enough and are in different components."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for value in batch["text"]:
                counts += np.bincount(shingle_set(value, words) % np.uint64(COUNTERS), minlength=COUNTERS)
        yield pd.DataFrame({"k": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts = np.zeros(COUNTERS, np.int64)
    for k, n in docs.select("text").mapInPandas(count, "k long, n long").groupBy("k").agg(F.sum("n")).collect():
        counts[k] = n

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, value, component in batch.itertuples(index=False):
                own = shingle_set(value, words)
                paths = rarest(own, counts, threshold).view(np.int64)
                yield pd.DataFrame({"path": paths, "doc_id": doc, "component": component, "weight": max(len(own), LEAST_WEIGHT)})

    rows = stored(docs.select("doc_id", "text", "component").mapInPandas(
        places, "path long, doc_id long, component long, weight long"), "duplicate_rarest")
    joined = rows.groupBy("path", "component").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
    nodes = joined.groupBy("path").agg(
        F.count(F.lit(1)).alias("components"), F.sum("n").alias("n"), F.sum("weight").alias("all"),
        F.max(F.struct("weight", "component")).alias("largest"), F.bit_xor("members").alias("members")).where("components > 1")
    nodes = nodes.groupBy("n", "members").agg(F.min(F.struct("path", "all", "largest")).alias("node")).select("node.*")
    blocks = lambda weight: F.when(F.col("all") <= NODE_SHINGLES, 1).otherwise(F.ceil(weight * 2 / NODE_SHINGLES)).cast("long")
    outside = F.col("all") - F.col("largest.weight")
    nodes = nodes.select("path", F.col("largest.component").alias("largest"), blocks(F.col("all")).alias("columns"), blocks(outside).alias("lines"))
    column, line = F.pmod(F.xxhash64("doc_id"), "columns"), F.pmod(F.xxhash64("doc_id"), "lines")
    with_outside = F.transform(F.sequence(F.lit(0).cast("long"), F.col("lines") - 1), lambda k: k * F.col("columns") + column)
    with_all = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda k: line * F.col("columns") + k)
    block = F.when(F.col("component") == F.col("largest"), with_outside).otherwise(F.array_union(with_outside, with_all))
    return rows.join(nodes, "path").select("path", "doc_id", F.explode(block).alias("block")).select(
        F.xxhash64("path", "block").alias("path"), "doc_id")


def compare(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set the number of its component within this node, by exact overlap."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    known, shingles = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    own, component = np.zeros(len(known), bool), np.arange(len(sets))
    for k in range(len(sets) - 1):
        last = int(np.searchsorted(sizes, sizes[k] / threshold + 1, "right"))
        if last <= k + 1 or (component[k:last] == component[k]).all():
            continue
        own[shingles[begins[k]:ends[k]]] = True
        shared = np.add.reduceat(own[shingles[begins[k + 1]:ends[last - 1]]], begins[k + 1:last] - begins[k + 1], dtype=np.int64)
        own[shingles[begins[k]:ends[k]]] = False
        union = sizes[k] + sizes[k + 1:last] - shared
        near = k + 1 + np.flatnonzero(shared * 1000 >= round(threshold * 1000) * union)
        if len(near):
            joined = np.unique(component[np.append(near, k)])
            component[np.isin(component, joined)] = joined[0]
    result = np.empty(len(sets), np.int64)
    result[order] = component
    return result


def likely(tokens: np.ndarray) -> np.ndarray:
    """For each row of tokens the number of its cluster: rows with `LIKELY` equal tokens, and chains."""
    component = np.arange(len(tokens))
    for k in range(len(tokens) - 1):
        if (component[k:] == component[k]).all():
            continue
        near = k + 1 + np.flatnonzero((tokens[k + 1:] == tokens[k]).sum(axis=1) >= LIKELY)
        if (component[near] != component[k]).any():
            joined = np.unique(component[np.append(near, k)])
            component[np.isin(component, joined)] = joined[0]
    return component


def groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Whole groups from batches sorted by ``key``."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if rest and rest[-1][key].iat[-1] != keys[0]:
            yield pd.concat(rest)
            rest = []
        for begin, end in zip([0, *cuts], cuts):
            yield pd.concat([*rest, batch.iloc[begin:end]]) if rest else batch.iloc[begin:end]
            rest = []
        rest.append(batch.iloc[cuts[-1] if len(cuts) else 0:])
    if rest:
        yield pd.concat(rest)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS,
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row for each document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own included. The ids are
    integers.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = stored(own.select("doc_id", fingerprint(F.col("text"), words).alias("p")).select("doc_id", "p.*"), "duplicate_prints")
    distinct = prints.where("doc_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
    classes = stored(distinct, "duplicate_classes")

    def clusters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for node in groups(batches, "path"):
            component = likely(np.vstack(node["tokens"].to_list()))
            order = np.argsort(component, kind="stable")
            ids = node["doc_id"].to_numpy()[order]
            found = np.split(ids, np.flatnonzero(np.diff(component[order])) + 1)
            rows = [(xxh3_64_intdigest(np.sort(own).tobytes()) - 2**63, doc) for own in found if len(own) > 1 for doc in own]
            if rows:
                yield pd.DataFrame(rows, columns=["path", "doc_id"])

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                rows = []
                for doc, value, paths, digest in batch.iloc[k:k + 500].itertuples(index=False):
                    found = shingle_set(value, words)
                    if set_digest(found) == digest:  # else another text with the same id
                        rows += [(path, doc, found.tobytes()) for path in paths]
                yield pd.DataFrame(rows, columns=["path", "doc_id", "shingles"])

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for node in groups(batches, "path"):
            component = compare([np.frombuffer(s, np.uint64) for s in node["shingles"]], threshold)
            linked = np.bincount(component)[component] > 1
            names = [f"{path}:{c}" for path, c in zip(node["path"], component)]
            yield pd.DataFrame({"doc_id": node["doc_id"], "link": names})[linked]

    texts = own.where("text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))

    def linked(nodes: DataFrame) -> DataFrame:
        nodes = nodes.join(classes.select("doc_id", "tokens"), "doc_id").repartition("path").sortWithinPartitions("path")
        places = nodes.select("path", "doc_id", "tokens").mapInPandas(clusters, "path long, doc_id long").groupBy("doc_id").agg(
            F.collect_set("path").alias("paths"))
        wanted = stored(places.join(classes.select("doc_id", "digest"), "doc_id"), "duplicate_places")
        full = texts.join(wanted.hint("merge"), "doc_id")  # that side grows with the corpus: no broadcast
        full = full.select("doc_id", "text", "paths", "digest").mapInPandas(sets, "path long, doc_id long, shingles binary")
        found = full.repartition("path").sortWithinPartitions("path").mapInPandas(links, "doc_id long, link string")
        return stored(found, "duplicate_links")

    nodes, crowded = branch(classes.drop("digest"))
    components = connected_components(linked(nodes), "doc_id", "link")
    if crowded is not None:
        known = crowded.join(components, "doc_id", "left").select(
            "doc_id", F.coalesce("component", "doc_id").alias("component"))
        more = linked(meet_at_rarest(texts.join(known.hint("merge"), "doc_id"), words, threshold))
        before = components.select("doc_id", F.col("component").cast("string").alias("link"))
        components = connected_components(before.union(more), "doc_id", "link")
    named = classes.select("doc_id", "digest").join(components, "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def first_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS,
                    threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without those that link to a smaller id, unchanged."""
    found = near_duplicates(docs, doc_id, text, words, threshold)
    later = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_later_id")).distinct()
    return docs.join(later, docs[doc_id] == later["_later_id"], "left_anti")
