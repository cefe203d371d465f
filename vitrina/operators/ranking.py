"""Ordering operators: top-k overall, top-k per group and global positions.

``top_k_per_group`` filters ``row_number() <= k``; Spark turns that filter into a window group limit
that also runs before the shuffle, so each map task sends at most ``k`` rows per group and a huge
group never lands whole in one task.

``with_global_position`` numbers rows 1, 2, … in a total order without moving them into a single
partition: the rows are range-partitioned and sorted, each partition's row count is taken, and the
counts' running sum (one row per partition, so its size is bounded by the partition count) gives each
partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered from 1."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be a total order).

    The sorted, tagged rows are checkpointed to the session's checkpoint folder so that the count and
    the numbering see the same partitioning, also after a lost executor.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_part = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + in_part + 1).cast("long"))
        .drop("_part", "_mono", "_offset")
    )
