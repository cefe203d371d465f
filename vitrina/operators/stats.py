"""Profiling statistics computed as distributed aggregates.

Exact quantiles (``value_summary``) are computed from the frequency table ``(group, value, rows)``
instead of buffering every value of a group: the table is built by a partial aggregation (map-side
combine), so its size is the number of distinct values per group, not the number of rows; windows
over value sub-ranges of each group yield running counts (see ``_with_running_counts``), and the
quantile at position ``p·(n−1)`` is interpolated linearly between the two neighbouring values, as
pandas and NumPy do. No group's values are ever sorted in a single task.

Where a function takes ``weight``, a row counts as often as that column (a positive whole number)
says. A join's result can so be profiled from one of its sides, without building the pairs.

Everything else is a single aggregation (``table_profile``, ``null_summary``, ``corr_matrix``) turned
into rows with ``inline``, or a scalar subquery (histogram edges) that Spark evaluates once and
inlines into the plan; no statistic is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

_G = "_group"


def _row_count(weight: str | None) -> Column:
    return F.count(F.lit(1)) if weight is None else F.sum(weight)


def value_frequencies(df: DataFrame, group_cols: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """``(group…, value, _c)``: rows per distinct non-NULL value of each group."""
    return df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(_row_count(weight).alias("_c"))


SUB_RANGES = 64


def _join_on_groups(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on ``cols`` where NULL matches NULL (a NULL group is a group like any other)."""
    if not cols:
        raise ValueError("group columns are required")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond).drop(*[f"_r_{c}" for c in cols])


def _with_running_counts(freq: DataFrame, group_cols: Sequence[str], value: str,
                         sub_ranges: int = SUB_RANGES) -> DataFrame:
    """Add ``_cum`` (rows up to and including this value), ``_n`` and ``_mean`` per group.

    Each group's distinct values are cut into ``sub_ranges`` ranges at approximate quantiles of the
    distinct values, so the running-count windows run per (group, range) in parallel even when one
    group holds most of the data. Each range's offset comes from a small table of range totals (one
    row per group and range), so the counts stay exact.
    """
    groups = list(group_cols)
    v = F.col(value)
    probs = [i / sub_ranges for i in range(1, sub_ranges)]
    cuts = freq.groupBy(*groups).agg(F.percentile_approx(v, probs, 10000).alias("_cuts"))
    tagged = _join_on_groups(freq, cuts, groups).select(
        *groups, value, "_c", F.size(F.filter(F.col("_cuts"), lambda c: c < v)).alias("_sub")
    )
    within = Window.partitionBy(*groups, "_sub").orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)
    running = tagged.withColumn("_cum_in", F.sum("_c").over(within))
    ranges = tagged.groupBy(*groups, "_sub").agg(
        F.sum("_c").alias("_sub_n"), F.sum(v * F.col("_c")).alias("_sub_sum")
    )
    before = Window.partitionBy(*groups).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = ranges.select(
        *groups, "_sub",
        F.coalesce(F.sum("_sub_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_sub_n").over(whole).alias("_n"),
        (F.sum("_sub_sum").over(whole) / F.sum("_sub_n").over(whole)).alias("_mean"),
    )
    joined = _join_on_groups(running, offsets, [*groups, "_sub"])
    return joined.withColumn("_cum", F.col("_offset") + F.col("_cum_in"))


def _value_at_rank(value: str, rank: Column) -> Column:
    """Value whose run of equal values covers 0-based ``rank`` (one row per group matches)."""
    hit = (F.col("_cum") - F.col("_c") <= rank) & (rank < F.col("_cum"))
    return F.max(F.when(hit, F.col(value)))


def quantile_aggs(value: str, probs: Mapping[str, float]) -> list[Column]:
    """Aggregates over a frequency table with running counts: one interpolated quantile per name."""
    out = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo, v_hi = _value_at_rank(value, lo), _value_at_rank(value, hi)
        frac = F.max(pos - lo)
        out.append((v_lo + (v_hi - v_lo) * frac).alias(name))
    return out


def value_summary(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probs: Mapping[str, float] | None = None,
    moments: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Per group: ``n`` and, over non-NULL values of ``value`` (double), exact quantiles ``probs``.

    With ``moments``: also ``mean``, ``std`` (sample, NULL below two values), ``min`` and ``max``.
    """
    probs = probs or {}
    groups = list(group_cols)
    src = df.select(*groups, F.col(value).cast("double").alias(value), *([weight] if weight else []))
    if not groups:
        src = src.withColumn(_G, F.lit(0))
        groups = [_G]
    freq = _with_running_counts(value_frequencies(src, groups, value, weight), groups, value)
    aggs = [F.sum("_c").alias("n")]
    if moments:
        dev2 = F.col("_c") * (F.col(value) - F.col("_mean")) * (F.col(value) - F.col("_mean"))
        aggs += [
            F.max("_mean").alias("mean"),
            F.when(F.sum("_c") > 1, F.sqrt(F.sum(dev2) / (F.sum("_c") - 1))).alias("std"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        ]
    aggs += quantile_aggs(value, probs)
    out = freq.groupBy(*groups).agg(*aggs)
    return out.drop(_G) if _G in groups else out


def nearest_ranks(df: DataFrame, group_cols: Sequence[str], value: str, probs: Mapping[str, float],
                  weight: str | None = None) -> DataFrame:
    """Per group: ``n`` and, for each of ``probs``, the value at rank ``ceil(p·n)``, never interpolated."""
    src = df.select(*group_cols, F.col(value).cast("double").alias(value), *([weight] if weight else []))
    freq = _with_running_counts(value_frequencies(src, group_cols, value, weight), group_cols, value)
    return freq.groupBy(*group_cols).agg(
        F.sum("_c").alias("n"), *[_value_at_rank(value, F.ceil(F.col("_n") * p) - 1).alias(name) for name, p in probs.items()]
    )


def box_stats(df: DataFrame, group_col: str, value: str, weight: str | None = None) -> DataFrame:
    """Box-plot numbers per group: n, q1, median, q3, whiskers within 1.5 IQR, outlier count."""
    src = df.where(F.col(group_col).isNotNull()).select(
        group_col, F.col(value).cast("double").alias(value), *([weight] if weight else []))
    freq = value_frequencies(src, [group_col], value, weight)
    quart = _with_running_counts(freq, [group_col], value).groupBy(group_col).agg(
        F.sum("_c").alias("n"), *quantile_aggs(value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    )
    fences = quart.select(
        group_col,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    v = F.col(value)
    whiskers = _join_on_groups(freq, fences, [group_col]).groupBy(group_col).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_hi"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("_c")).otherwise(0)).alias("outliers"),
    )
    return _join_on_groups(quart, whiskers, [group_col]).select(
        group_col, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi",
        F.col("outliers").cast("long").alias("outliers"),
    )


def histogram(df: DataFrame, value: str, bins: int = 50, weight: str | None = None) -> DataFrame:
    """Equal-width bins from min to max: ``bin, lo, hi, n``; empty bins kept; NULLs skipped.

    Bins are left-closed and the maximum falls in the last bin. When all values are equal the range
    is widened to ``[v − 0.5, v + 0.5]``.
    """
    spark = df.sparkSession
    src = df.select(F.col(value).cast("double").alias("x"), *([weight] if weight else []))
    vals = value_frequencies(src, [], "x", weight)
    lowest, highest = F.min("x"), F.max("x")
    widen = F.when(lowest == highest, 0.5).otherwise(0.0)
    edges = vals.agg(F.struct((lowest - widen).alias("lo"), (highest + widen).alias("hi")).alias("e")).scalar()
    lo0, hi0 = edges["lo"], edges["hi"]
    width = (hi0 - lo0) / F.lit(float(bins))
    counts = (
        vals.select(F.least(F.floor((F.col("x") - lo0) / width) + 1, F.lit(bins)).cast("int").alias("bin"), "_c")
        .groupBy("bin")
        .agg(F.sum("_c").alias("n"))
    )
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (lo0 + (F.col("bin") - 1) * width).alias("lo"),
        (lo0 + F.col("bin") * width).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


PAIR_SUMS = ["n", "x", "y", "xx", "yy", "xy"]
PAIR_RANGES = ["x_min", "x_max", "y_min", "y_max"]


def pair_sums(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per ``keys`` and unordered pair ``(a, b)`` of columns: counts, sums, squares, products and
    ranges over the rows where both are present; what `correlations` needs, and can be added up."""
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                      for i, a in enumerate(cols) for b in cols[i:]])
    x, y = F.col("x"), F.col("y")
    return df.select(*keys, F.inline(pairs)).where(x.isNotNull() & y.isNotNull()).groupBy(*keys, "a", "b").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"),
        F.sum(x * x).alias("xx"), F.sum(y * y).alias("yy"), F.sum(x * y).alias("xy"),
        F.min(x).alias("x_min"), F.max(x).alias("x_max"), F.min(y).alias("y_min"), F.max(y).alias("y_max"),
    )


def correlations(sums: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``col_a, col_b, corr`` for every ordered pair, from `pair_sums` rows (any number for each pair).

    Sums of squares cancel where values hardly differ: six digits hold while a column's deviation is
    above a hundred-thousandth of its mean.
    """
    total = sums.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in PAIR_SUMS],
        *[(F.min if c.endswith("min") else F.max)(c).alias(c) for c in PAIR_RANGES])
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    defined = (n >= 2) & (F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max"))
    spread = F.sqrt((F.col("xx") - x * x / n) * (F.col("yy") - y * y / n))
    value = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise((F.col("xy") - x * y / n) / spread)
    corr = total.select("a", "b", F.when(defined, value).alias("corr"))
    all_pairs = sums.sparkSession.createDataFrame(
        [(a, b, min(a, b, key=cols.index), max(a, b, key=cols.index)) for a in cols for b in cols],
        "col_a string, col_b string, a string, b string",
    )
    return all_pairs.join(corr, ["a", "b"], "left").select("col_a", "col_b", "corr")


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both values are present.

    NULL when fewer than two such rows or either column is constant over them; 1 on the diagonal
    where defined. One grouped aggregation with partial aggregation computes the sums of all pairs.
    """
    return correlations(pair_sums(df, [], cols), cols)


def is_missing(field: StructField) -> Column:
    """NULL, or NaN in a floating column."""
    c = F.col(field.name)
    return c.isNull() | F.isnan(c) if isinstance(field.dataType, (DoubleType, FloatType)) else c.isNull()


def column_profile(df: DataFrame, fields: Sequence[StructField], present: Mapping[str, Column], rows: Column) -> DataFrame:
    """``column_name, dtype, non_null, row_count`` for each of ``fields``, from aggregates over ``df``."""
    counts = df.agg(rows.alias("_rows"), *[present[f.name].alias(f"_nn{i}") for i, f in enumerate(fields)])
    return counts.select(F.inline(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            F.coalesce(F.col(f"_nn{i}"), F.lit(0)).alias("non_null"),
            F.coalesce(F.col("_rows"), F.lit(0)).alias("row_count"),
        )
        for i, f in enumerate(fields)
    ])))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, dtype, non_null, row_count``."""
    return column_profile(df, df.schema.fields, {c: F.count(F.col(c)) for c in df.columns}, F.count(F.lit(1)))


def ranked_nulls(counts: DataFrame) -> DataFrame:
    """``position, column_name, nulls``, largest first, from a `column_profile`."""
    per_col = counts.select("column_name", (F.col("row_count") - F.col("non_null")).alias("nulls"))
    order = Window.orderBy(F.col("nulls").desc(), F.col("column_name").asc())
    return per_col.select(F.row_number().over(order).cast("int").alias("position"), "column_name", "nulls")


def null_summary(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN in floating columns), largest first: position, name, nulls."""
    present = {f.name: F.count_if(~is_missing(f)) for f in df.schema.fields}
    return ranked_nulls(column_profile(df, df.schema.fields, present, F.count(F.lit(1))))


def top_values(df: DataFrame, col: str, k: int = 10, weight: str | None = None) -> DataFrame:
    """The ``k`` most frequent non-NULL values: ``rank, <col>, count``; ties by value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(_row_count(weight).alias("count"))
    order = [F.col("count").desc(), F.col(col).asc()]
    limited = counts.orderBy(*order).limit(k)
    return limited.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), col, "count")


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order, so that a preview repeats."""
    return df.orderBy(*order_by).limit(n)
