"""Keep one row per key: the latest or the earliest by an explicit order.

Implemented as ``row_number() = 1`` over a window partitioned by the key. Spark turns that filter
into a window group limit that also runs before the shuffle: each map task sorts its own rows and
sends only its first row per key, so a key holding a third of all rows costs one row per map task,
not a third of the data in one task. Unlike ``max_by(struct(row), …)``, this never copies wide rows
(long review texts, nested payloads) into an aggregation buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], latest: bool,
          values: Sequence[str] | None) -> DataFrame:
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = df.select(*keys, *[v for v in values if v not in keys], *[c.alias(f"_o{i}") for i, c in enumerate(cols)])
    names = [F.col(f"_o{i}") for i in range(len(cols))]
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() if latest else c.asc_nulls_last() for c in names])
    return ordered.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*keys, *values)


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL keys group together)."""
    return _pick(df, keys, order, True, values)


def earliest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the least ``order`` tuple."""
    return _pick(df, keys, order, False, values)
