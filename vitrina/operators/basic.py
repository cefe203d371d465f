"""Filters, projections, joins and unnesting over bronze and silver DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENDPOINTS = ("productDetail", "reviewStats", "reviews")


def bronze_valid(bronze: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Rows of one endpoint (or all) with HTTP status exactly 200 and a payload.

    The predicates are plain column comparisons, so they reach the Parquet scan as pushed filters.
    """
    cond = (F.col("http_status") == 200) & F.col("raw_response").isNotNull()
    if endpoint is not None:
        cond = (F.col("endpoint") == endpoint) & cond
    return bronze.where(cond)


def bronze_with_payload(bronze: DataFrame, endpoint: str) -> DataFrame:
    """Rows of one endpoint that carry a payload, whatever their status."""
    return bronze.where((F.col("endpoint") == endpoint) & F.col("raw_response").isNotNull())


def struct_flatten(df: DataFrame, col: str) -> DataFrame:
    """Lift the fields of struct column ``col`` to top-level columns (other columns kept)."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, f"{col}.*")


def typed(col: Column, data_type: str, strict: bool = False) -> Column:
    """Cast a payload leaf; a value that does not fit becomes NULL (``strict`` raises instead)."""
    return col.cast(data_type) if strict else col.try_cast(data_type)


def typed_project(
    df: DataFrame, fields: Sequence[tuple[str | Column, str | None, str]], strict: bool = False
) -> DataFrame:
    """Select, cast and rename: each field is ``(path or column, type or None, alias)``."""
    cols = []
    for path, data_type, alias in fields:
        c = F.col(path) if isinstance(path, str) else path
        cols.append((typed(c, data_type, strict) if data_type else c).alias(alias))
    return df.select(*cols)


def require_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where a listed column is NULL or an empty array."""
    cond = F.lit(True)
    for name in cols:
        c = F.col(name)
        field = df.schema[name] if name in df.columns else None
        if field is not None and field.dataType.typeName() == "array":
            cond = cond & c.isNotNull() & (F.size(c) > 0)
        else:
            cond = cond & c.isNotNull()
    return df.where(cond)


def priced_products(products: DataFrame) -> DataFrame:
    """Products with a positive price and a breadcrumb section."""
    return products.where((F.col("price") > 0) & F.col("breadcrumb_section").isNotNull())


def left_enrich(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left outer equi-join: no match gives NULLs, repeated keys multiply rows.

    No broadcast hint: adaptive execution measures the right side at run time and broadcasts it only
    when it is small; otherwise both sides shuffle on the key and skewed keys are split.
    """
    return left.join(right, on=on, how="left")


def left_enrich_repeated(left: DataFrame, right: DataFrame, on: str, rows: int = 200) -> DataFrame:
    """``left_enrich`` for keys that repeat on both sides, whose pairs are far more than their rows.

    Skewed keys are otherwise found by the bytes read, which stay small here. So the left rows of a key are
    dealt into parts of about ``rows`` rows, each of which meets its own copy of the key's right rows. The number
    of partitions is given, because adaptive execution would merge partitions that are small before the join.
    """
    parts, part = F.col("_parts"), F.col("_part")
    repeated = left.groupBy(on).agg(F.ceil(F.count(F.lit(1)) / rows).alias("_parts")).where(parts > 1)
    # Rows are numbered as they are read, so that a repeated task deals them alike.
    numbered = left.withColumn("_row", F.monotonically_increasing_id())
    dealt = numbered.join(repeated, on, "left").withColumn(
        "_part", F.coalesce(F.col("_row") % parts, F.lit(0))).drop("_parts", "_row")
    copies = right.join(repeated, on, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(parts, F.lit(1)) - 1))).drop("_parts")
    n = 4 * left.sparkSession.sparkContext.defaultParallelism
    return left_enrich(dealt.repartition(n, on, part), copies.repartition(n, on, part), [on, "_part"]).drop("_part")


def array_unnest(df: DataFrame, array_col: str | Column, keep: Sequence[str | Column], alias: str = "item",
                 with_position: bool = False) -> DataFrame:
    """One row per array element (inner): NULL or empty arrays give no rows; NULL elements give rows.

    Written as ``posexplode_outer`` followed by ``pos IS NOT NULL``, which has exactly these semantics.
    A plain ``explode`` makes Spark infer a ``size(array) > 0`` filter and push it below the
    projection, so an array that comes from ``from_json`` would be parsed a second time in that
    filter.
    """
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    rows = df.select(*keep, F.posexplode_outer(arr).alias("pos", alias)).where(F.col("pos").isNotNull())
    names = [k if isinstance(k, str) else None for k in keep]
    kept = [c for c in rows.columns if c not in ("pos", alias)] if None in names else names
    return rows.select(*kept, *(["pos"] if with_position else []), alias)
