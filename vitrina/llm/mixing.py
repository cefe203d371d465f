"""Mixing sources to target weights by weighted fair queueing.

The documents of each source queue up in a shuffled order. A document's virtual finish time is the
number of words its source has sent so far, this document included, divided by the source's target:
every source that keeps to its target finishes at time 1. Sorting all documents by finish time and
cutting the sequence at the total budget gives the mix. A source whose target exceeds its size
repeats its queue, up to ``max_passes`` times.

Targets: source number i in code point order (null last) has weight ``weights[i mod len]``. The
sources share the budget, which is the size of all documents, by weight. No target exceeds
``max_passes`` times its source's size; what is over is shared among the others by weight.

How it scales: only (source, ticket, size) rows of a few bytes are shuffled, never texts. Running
sums come from per-bucket and per-partition totals, so a source with a third of all rows is summed by
many tasks. The outcome is one cut ticket for each source and pass, so that documents need no join
by id: they look up their source's cuts.

Odd input: a null or blank text has size 0 and adds nothing; null is a source of its own; rows equal
in id and text share a ticket and are taken or left together; no rows give no rows; existing columns
called like the results are replaced. The shuffle is a hash, so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import stored, word_count

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
#: Rows that one running sum covers, on average.
BUCKET_ROWS = 50_000


def ticket(doc_id: str, text: str) -> Column:
    """A document's place in its source's shuffled queue: a long from 0."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(doc_id), F.col(text)), 1)


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source of ``sizes (source, size)``: ``source, source_no, source_size, target``.

    The windows here run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = totals.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights))
    # Fill sources in the order in which a rising level (budget per unit of weight) reaches their cap.
    cap = F.col("source_size") * F.lit(float(max_passes))
    order = Window.orderBy("_reached", "source_no")
    everything = Window.partitionBy()
    levels = (
        numbered.withColumn("_weight", weight).withColumn("_cap", cap).withColumn("_reached", F.col("_cap") / F.col("_weight"))
        .withColumn("_before", F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", (F.sum("source_size").over(everything) - F.col("_before")) / F.col("_open"))
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_reached"), F.struct("_reached", "source_no", "_level"))).over(everything)["_level"])
    )
    target = F.least(F.col("_cap"), F.coalesce("_level", F.lit(0.0)) * F.col("_weight"))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def cuts(queue: DataFrame, targets: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """The last ticket each source gets through in each pass: ``source_no, cuts`` (array of longs).

    ``queue`` has ``source_no, source_size, target, ticket, size``.
    """
    buckets = max(1, queue.count() // BUCKET_ROWS)
    in_bucket = Window.partitionBy("source_no", "_bucket").orderBy("ticket")
    bucket = F.floor(F.col("ticket") / F.lit(2.0**63) * F.lit(buckets)).cast("long")
    queue = queue.where("size > 0 AND target > 0").withColumn("_bucket", bucket)
    before = Window.partitionBy("source_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (queue.groupBy("source_no", "_bucket").agg(F.sum("size").alias("_size"))
               .select("source_no", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")))
    passes = F.sequence(F.lit(0), F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_passes - 1)).cast("int"))
    finished = (
        queue.join(offsets, ["source_no", "_bucket"])
        .withColumn("_sent", F.col("_offset") + F.sum("size").over(in_bucket))
        .withColumn("pass", F.explode(passes))
        .select("source_no", "pass", "ticket", "size",
                ((F.col("_sent") + F.col("pass") * F.col("source_size")) / F.col("target")).alias("finish"))
    )
    order = ["finish", "source_no", "pass", "ticket"]
    line = stored(finished.orderBy(*order).withColumn("_part", F.spark_partition_id()), "mix_line")
    parts = line.groupBy("_part").agg(F.sum("size").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = parts.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("n")).first()["n"]
    so_far = F.col("_offset") + F.sum("size").over(Window.partitionBy("_part").orderBy(*order))
    taken = line.join(parts, "_part").withColumn("_so_far", so_far).where(F.col("_so_far") <= F.lit(total))
    last = taken.groupBy("source_no", "pass").agg(F.max("ticket").alias("_cut"))
    return last.groupBy("source_no").agg(F.collect_list("_cut").alias("cuts"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[int] = WEIGHTS, max_passes: int = MAX_PASSES) -> tuple[DataFrame, DataFrame]:
    """The measured documents and the plan of the mix.

    First frame: a row for each document with ``doc_id, source, ticket, size``. Second frame: a row
    for each source with ``source, source_size, target, cuts``. A document is taken once for each cut
    that is not below its ticket (`times_taken`).
    """
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                               ticket(doc_id, text).alias("ticket"), word_count(F.col(text)).alias("size")), "mix_sizes")
    targets = stored(source_targets(sized, weights, max_passes), "mix_targets")
    queue = with_source(sized, targets).select("source_no", "source_size", "target", "ticket", "size")
    plan = targets.join(cuts(queue, targets, max_passes), "source_no", "left")
    return sized, stored(plan.select("source", "source_size", "target", F.coalesce("cuts", F.array().cast("array<bigint>")).alias("cuts")), "mix_plan")


def with_source(df: DataFrame, by_source: DataFrame) -> DataFrame:
    """``df`` with the columns of its row's source; adaptive execution picks the join by size."""
    small = by_source.withColumnRenamed("source", "_source")
    return df.join(small, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def times_taken(ticket_col: Column, cuts_col: Column) -> Column:
    return F.size(F.filter(cuts_col, lambda cut: cut >= ticket_col))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, as often as it takes them, with the columns of ``docs``.

    ``docs`` needs ``doc_id, text, source``.
    """
    _, plan = mix(docs)
    small = plan.select(F.col("source").alias("_mix_source"), F.col("cuts").alias("_mix_cuts"))
    taken = times_taken(ticket("doc_id", "text"), F.col("_mix_cuts"))
    joined = docs.join(small, docs["source"].eqNullSafe(F.col("_mix_source")))
    repeated = joined.withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), taken)))
    return repeated.select(*[f"`{c}`" for c in docs.columns])
