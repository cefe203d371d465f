"""Runs of equal rows that follow each other, for each key, with no key in one task.

The rows are range-partitioned by key and order, so a key with very many rows spans several partitions.
Runs are first formed inside each partition. What the partitions must know of each other is one row per
key and partition: how many runs there are, and the values of the first and the last. That tells where a
run goes on from one partition to the next, and how many runs came before; equal numbers are then merged
by a plain aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_runs(df: DataFrame, key: str, time: str, tie: str, values: Sequence[str]) -> DataFrame:
    """``key, run, *values, first_time, next_time, rows``: longest runs of equal ``values`` by ``(time, tie)``.

    ``run`` counts from 1 for each key. NULL equals NULL. ``next_time`` is the first time of the next run,
    NULL for the last. Key and order must not be NULL. The partitioned rows are checkpointed, so that all
    steps see the same partitions, also after a lost executor.
    """
    parts = (df.select(key, time, tie, F.struct(*values).alias("_values")).repartitionByRange(key, time, tie)
             .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    inside = Window.partitionBy(key, "_part").orderBy(time, tie)
    before = F.lag(F.struct("_values")).over(inside)
    begins = parts.withColumn("_begins", F.when(before.isNull() | ~before["_values"].eqNullSafe(F.col("_values")), 1).otherwise(0))
    numbered = begins.withColumn("_nth", F.sum("_begins").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(key, "_part", "_nth").agg(
        F.first("_values").alias("_values"), F.min(time).alias("first_time"), F.count(F.lit(1)).alias("rows"))

    edges = runs.groupBy(key, "_part").agg(
        F.max("_nth").alias("_runs"), F.min_by(F.struct("_values"), "_nth").alias("_first"), F.max_by(F.struct("_values"), "_nth").alias("_last"))
    by_part = Window.partitionBy(key).orderBy("_part")
    goes_on = F.coalesce(F.lag("_last").over(by_part).eqNullSafe(F.col("_first")), F.lit(False)).cast("int")
    edges = edges.withColumn("_goes_on", goes_on).withColumn("_new", F.col("_runs") - F.col("_goes_on"))
    earlier = F.coalesce(F.sum("_new").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = edges.select(key, "_part", (earlier - F.col("_goes_on")).alias("_offset"))

    placed = runs.join(offsets, [key, "_part"]).select(
        key, (F.col("_offset") + F.col("_nth")).alias("run"), "_values", "first_time", "rows")
    # The start of a run is also the end of the one before.
    ends = placed.select(key, (F.col("run") - 1).alias("run"), F.col("first_time").alias("next_time")).where("run > 0")
    merged = placed.unionByName(ends, allowMissingColumns=True).groupBy(key, "run").agg(
        F.first("_values", ignorenulls=True).alias("_values"), F.min("first_time").alias("first_time"),
        F.min("next_time").alias("next_time"), F.sum("rows").alias("rows"))
    return merged.select(key, "run", "_values.*", "first_time", "next_time", "rows")
