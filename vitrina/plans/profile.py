"""Profiles of the gold price-feature table: the numbers behind the exploratory charts.

The gold table pairs each detail row of a product with each of its statistics rows, so it grows with
the square of a product's fetches. The jobs don't build it: `GoldRows` says for each detail row how
many gold rows it stands for, and the profiles count it that often. The work grows with the fetches.

The profile functions also take any DataFrame with the gold columns, each row then counting once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vitrina.functions.scalar import rating_bucket
from vitrina.operators import stats
from vitrina.operators.basic import left_enrich, priced_products
from vitrina.plans.gold import GOLD_COLUMNS, GOLD_PRICE_FEATURES_SQL, STATS_FEATURES
from vitrina.plans.silver import products_enriched, silver_product, silver_review, silver_review_stats
from vitrina.sources import schemas, tables

NUMERIC_FEATURES = [
    "price", "sales", "rating", "review_count", "avg_rating", "recommendation_rate", "complaint_rate",
]
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


@dataclass(frozen=True)
class GoldRows:
    """The gold table's two sides before they are paired.

    ``products`` holds the priced, categorised detail rows and ``ROWS``, the number of gold rows of each:
    the statistics rows of its product, at least one. ``stats`` holds the statistics rows.
    """

    products: DataFrame
    stats: DataFrame


ROWS = "gold_rows"
DETAIL_FEATURES = [c for c in NUMERIC_FEATURES if c not in STATS_FEATURES]
RATING_FEATURES = [c for c in NUMERIC_FEATURES if c in STATS_FEATURES]


def gold_rows(bronze: DataFrame) -> GoldRows:
    """Both sides of the gold table, from bronze."""
    stats_rows = silver_review_stats(bronze).select(*STATS_FEATURES)
    per_product = stats_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias(ROWS))
    details = left_enrich(priced_products(silver_product(bronze)), per_product, "product_id")
    columns = [c for c in GOLD_COLUMNS if c not in STATS_FEATURES or c == "product_id"]
    return GoldRows(details.select(*columns, F.coalesce(ROWS, F.lit(1)).alias(ROWS)), stats_rows)


def _gold_columns(gold: GoldRows, missing: Callable[[StructField], Column]) -> DataFrame:
    """Profile of the gold columns; ``missing`` says which values don't count as present."""
    fields = StructType.fromDDL(schemas.GOLD).fields
    ratings = [f for f in fields if f.name in STATS_FEATURES and f.name != "product_id"]
    per_product = gold.stats.groupBy("product_id").agg(*[F.count_if(~missing(f)).alias(f"{f.name}_present") for f in ratings])
    joined = left_enrich(gold.products, per_product, "product_id")
    present = {f.name: F.sum(F.when(~missing(f), F.col(ROWS)).otherwise(0)) for f in fields if f not in ratings}
    present |= {f.name: F.sum(f"{f.name}_present") for f in ratings}
    return stats.column_profile(joined, fields, present, F.sum(ROWS))


def gold_column_profile(gold: GoldRows) -> DataFrame:
    """`stats.table_profile` of the gold table."""
    return _gold_columns(gold, lambda f: F.col(f.name).isNull())


def gold_null_summary(gold: GoldRows) -> DataFrame:
    """`stats.null_summary` of the gold table."""
    return stats.ranked_nulls(_gold_columns(gold, stats.is_missing))


def gold_correlations(gold: GoldRows) -> DataFrame:
    """`feature_correlations` of the gold table, from sums per product.

    Every detail row of a product meets every statistics row of it. So sums over one side are multiplied
    by the other side's row count, and sums of products of both sides are products of sums.
    """
    fields = ["a", "b", *stats.PAIR_SUMS, *stats.PAIR_RANGES]

    def per_product(df: DataFrame, keys: list[str], features: list[str], name: str) -> DataFrame:
        """One row per product with a short list: the sums of each pair of ``features``."""
        return stats.pair_sums(df, keys, features).groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias(name))

    def times(sums: Column, count: Column) -> Column:
        return F.transform(sums, lambda s: F.struct(
            *[(s[c] * count if c in stats.PAIR_SUMS else s[c]).alias(c) for c in fields]))

    def across(d: Column, r: Column) -> Column:
        values = {"a": d["a"], "b": r["b"], "n": d["n"] * r["n"], "x": d["x"] * r["n"], "y": r["x"] * d["n"],
                  "xx": d["xx"] * r["n"], "yy": r["xx"] * d["n"], "xy": d["x"] * r["x"],
                  "x_min": d["x_min"], "x_max": d["x_max"], "y_min": r["x_min"], "y_max": r["x_max"]}
        return F.struct(*[values[c].alias(c) for c in fields])

    def single(sums: Column) -> Column:
        return F.filter(sums, lambda s: s["a"] == s["b"])

    details = per_product(gold.products, ["product_id", ROWS], DETAIL_FEATURES, "d")
    ratings = per_product(gold.stats, ["product_id"], RATING_FEATURES, "r")
    d, r = F.col("d"), F.coalesce("r", F.array())
    n_details = F.array_max(F.transform(d, lambda s: s["n"]))  # the price is never missing
    both = F.flatten(F.transform(single(d), lambda x: F.transform(single(r), lambda y: across(x, y))))
    sums = left_enrich(details, ratings, "product_id").select(
        F.inline(F.concat(times(d, F.col(ROWS)), times(r, n_details), both)))
    return stats.correlations(sums, NUMERIC_FEATURES)


def price_describe(gold: DataFrame, weight: str | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of the price."""
    s = stats.value_summary(gold, [], "price", QUARTILES, weight=weight)
    return s.select(F.col("n").cast("long").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max")


def price_by_section(gold: DataFrame, weight: str | None = None) -> DataFrame:
    """Median, mean and count of prices per breadcrumb section, by mean descending."""
    s = stats.value_summary(gold, ["breadcrumb_section"], "price", {"median": 0.5}, weight=weight)
    order = Window.orderBy(F.col("mean").desc(), F.col("breadcrumb_section").asc())
    return s.select(
        F.row_number().over(order).cast("int").alias("position"),
        "breadcrumb_section", "median", "mean", F.col("n").cast("long").alias("count"),
    )


def price_by_eshop(gold: DataFrame, weight: str | None = None) -> DataFrame:
    """Median price and row count per sub-store (NULL store left out), highest median first."""
    s = stats.value_summary(gold.where(F.col("eshop").isNotNull()), ["eshop"], "price", {"median": 0.5},
                            moments=False, weight=weight)
    order = Window.orderBy(F.col("median").desc(), F.col("eshop").asc())
    return s.select(
        F.row_number().over(order).cast("int").alias("position"),
        "eshop", "median", F.col("n").cast("long").alias("count"),
    )


def price_box_by_rating(gold: DataFrame, weight: str | None = None) -> DataFrame:
    """Box-plot statistics of price per right-closed product-rating bucket."""
    bucketed = gold.select(rating_bucket(F.col("rating")).alias("bucket"), "price", *([weight] if weight else []))
    return stats.box_stats(bucketed, "bucket", "price", weight)


def price_histogram(gold: DataFrame, bins: int = 50, weight: str | None = None) -> DataFrame:
    return stats.histogram(gold, "price", bins, weight)


def log_price_histogram(gold: DataFrame, bins: int = 50, weight: str | None = None) -> DataFrame:
    """Histogram of ``log10(price)`` over positive prices."""
    logs = gold.where(F.col("price") > 0).select(F.log10(F.col("price").cast("double")).alias("log_price"),
                                               *([weight] if weight else []))
    return stats.histogram(logs, "log_price", bins, weight)


def feature_correlations(gold: DataFrame) -> DataFrame:
    return stats.corr_matrix(gold, NUMERIC_FEATURES)


def top_warranties(gold: DataFrame, k: int = 10, weight: str | None = None) -> DataFrame:
    return stats.top_values(gold, "warranty", k, weight).select("rank", "warranty", "count")


def approx_price_quantiles_by_section(gold: DataFrame, weight: str | None = None) -> DataFrame:
    """Quartiles and 90th percentile per section as prices that occur, for sections of any size."""
    probs = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}
    return stats.nearest_ranks(gold, ["breadcrumb_section"], "price", probs, weight)


def approx_distinct_reviewers_by_section(reviews: DataFrame, products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Reviews and approximate distinct authors per section of the reviewed product.

    ``approx_count_distinct`` keeps a fixed-size sketch per group, whatever the number of authors.
    """
    sections = products.select("product_id", "breadcrumb_section")
    joined = reviews.where(F.col("author").isNotNull()).select("product_id", "author").join(
        sections, "product_id", "left"
    )
    return joined.groupBy("breadcrumb_section").agg(
        F.count(F.lit(1)).alias("reviews"), F.approx_count_distinct("author", rsd).alias("reviewers")
    )


def gold_profile_report(gold: GoldRows) -> DataFrame:
    """All profiles of the gold table in one long table: ``(report, item, metric, value)``."""

    def long(df: DataFrame, report: str, item_cols: list[str], metrics: list[str]) -> DataFrame:
        item = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in item_cols]) \
            if item_cols else F.lit("")
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        return df.select(F.lit(report).alias("report"), item.alias("item"), F.inline(pairs))

    products = gold.products
    parts = [
        long(gold_column_profile(gold), "table_profile", ["column_name", "dtype"], ["non_null", "row_count"]),
        long(gold_null_summary(gold), "null_summary", ["column_name"], ["nulls"]),
        long(price_describe(products, weight=ROWS), "price_describe", [], ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        long(price_histogram(products, weight=ROWS), "price_histogram", ["bin"], ["lo", "hi", "n"]),
        long(log_price_histogram(products, weight=ROWS), "log_price_histogram", ["bin"], ["lo", "hi", "n"]),
        long(gold_correlations(gold), "feature_correlations", ["col_a", "col_b"], ["corr"]),
        long(price_by_section(products, weight=ROWS), "price_by_section", ["breadcrumb_section"], ["median", "mean", "count"]),
        long(price_by_eshop(products, weight=ROWS), "price_by_eshop", ["eshop"], ["median", "count"]),
        long(price_box_by_rating(products, weight=ROWS), "price_box_by_rating", ["bucket"],
             ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers"]),
        long(top_warranties(products, weight=ROWS), "top_warranties", ["rank", "warranty"], ["count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_column_profile(gold_rows(tables.bronze(spark, data_dir)))


def null_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_null_summary(gold_rows(tables.bronze(spark, data_dir)))


def feature_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_correlations(gold_rows(tables.bronze(spark, data_dir)))


def gold_profile_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_profile_report(gold_rows(tables.bronze(spark, data_dir)))


def price_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_describe(gold_rows(tables.bronze(spark, data_dir)).products, weight=ROWS)


def price_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_histogram(gold_rows(tables.bronze(spark, data_dir)).products, weight=ROWS)


def log_price_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_price_histogram(gold_rows(tables.bronze(spark, data_dir)).products, weight=ROWS)


def price_by_section_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_by_section(gold_rows(tables.bronze(spark, data_dir)).products, weight=ROWS)


def price_by_eshop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_by_eshop(gold_rows(tables.bronze(spark, data_dir)).products, weight=ROWS)


def price_box_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_box_by_rating(gold_rows(tables.bronze(spark, data_dir)).products, weight=ROWS)


def top_warranties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_warranties(gold_rows(tables.bronze(spark, data_dir)).products, weight=ROWS)


def approx_price_quantiles_by_section_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_price_quantiles_by_section(gold_rows(tables.bronze(spark, data_dir)).products, weight=ROWS)


def approx_distinct_reviewers_by_section_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = tables.bronze(spark, data_dir)
    return approx_distinct_reviewers_by_section(silver_review(b), products_enriched(b))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_G = f"WITH g AS ({GOLD_PRICE_FEATURES_SQL})"
_GOLD_TYPES = [
    ("product_id", "int"), ("price", "decimal(18,4)"), ("name", "string"), ("breadcrumb_section", "string"),
    ("breadcrumb_category", "string"), ("breadcrumb_subcategory", "string"), ("producer_id", "int"),
    ("eshop", "string"), ("sales", "int"), ("warranty", "string"), ("spec_summary", "string"),
    ("rating", "double"), ("in_stock", "boolean"), ("review_count", "int"), ("avg_rating", "double"),
    ("recommendation_rate", "double"), ("complaint_rate", "double"),
]

TABLE_PROFILE_SQL = _G + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS dtype, count({c}) AS non_null, count(*) AS row_count FROM g"
    for c, t in _GOLD_TYPES
)

_NULLS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "") + ") AS nulls FROM g"
    for c, t in _GOLD_TYPES
)
NULL_SUMMARY_SQL = (
    f"{_G}, n AS ({_NULLS}) SELECT CAST(row_number() OVER (ORDER BY nulls DESC, column_name) AS INTEGER) "
    "AS position, column_name, nulls FROM n"
)

PRICE_DESCRIBE_SQL = f"""{_G}, v AS (SELECT CAST(price AS DOUBLE) AS x FROM g WHERE price IS NOT NULL)
SELECT count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max FROM v"""


def _histogram_sql(values: str) -> str:
    return f"""{_G}, v AS ({values}),
e AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0 FROM v),
w AS (SELECT lo0, (hi0 - lo0) / 50.0 AS width FROM e),
c AS (SELECT CAST(least(floor((x - lo0) / width) + 1, 50) AS INTEGER) AS bin, count(*) AS n FROM v, w GROUP BY 1),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT b.bin, lo0 + (b.bin - 1) * width AS lo, lo0 + b.bin * width AS hi, coalesce(c.n, 0) AS n
FROM b CROSS JOIN w LEFT JOIN c ON b.bin = c.bin"""


PRICE_HISTOGRAM_SQL = _histogram_sql("SELECT CAST(price AS DOUBLE) AS x FROM g WHERE price IS NOT NULL")
LOG_PRICE_HISTOGRAM_SQL = _histogram_sql("SELECT log10(CAST(price AS DOUBLE)) AS x FROM g WHERE price > 0")


def _corr_select(a: str, b: str) -> str:
    n, sxx, syy = f"regr_count(y_{b}, x_{a})", f"regr_sxx(y_{b}, x_{a})", f"regr_syy(y_{b}, x_{a})"
    value = "1.0" if a == b else f"regr_sxy(y_{b}, x_{a}) / sqrt({sxx} * {syy})"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {n} >= 2 AND {sxx} > 0 AND {syy} > 0 "
            f"THEN {value} END AS corr FROM v")


_CORR_COLS = ", ".join(f"CAST({c} AS DOUBLE) AS x_{c}, CAST({c} AS DOUBLE) AS y_{c}" for c in NUMERIC_FEATURES)
FEATURE_CORRELATIONS_SQL = f"{_G}, v AS (SELECT {_CORR_COLS} FROM g) " + " UNION ALL ".join(
    _corr_select(a, b) for a in NUMERIC_FEATURES for b in NUMERIC_FEATURES
)

PRICE_BY_SECTION_SQL = f"""{_G}, s AS (
  SELECT breadcrumb_section, median(CAST(price AS DOUBLE)) AS median, avg(CAST(price AS DOUBLE)) AS mean,
         count(price) AS count FROM g WHERE price IS NOT NULL GROUP BY breadcrumb_section)
SELECT CAST(row_number() OVER (ORDER BY mean DESC, breadcrumb_section) AS INTEGER) AS position,
  breadcrumb_section, median, mean, count FROM s"""

PRICE_BY_ESHOP_SQL = f"""{_G}, s AS (
  SELECT eshop, median(CAST(price AS DOUBLE)) AS median, count(price) AS count
  FROM g WHERE eshop IS NOT NULL AND price IS NOT NULL GROUP BY eshop)
SELECT CAST(row_number() OVER (ORDER BY median DESC, eshop) AS INTEGER) AS position, eshop, median, count FROM s"""

PRICE_BOX_BY_RATING_SQL = f"""{_G}, v AS (
  SELECT CASE WHEN rating > 0 AND rating <= 2 THEN '(0, 2]' WHEN rating > 2 AND rating <= 3 THEN '(2, 3]'
              WHEN rating > 3 AND rating <= 4 THEN '(3, 4]' WHEN rating > 4 AND rating <= 4.5 THEN '(4, 4.5]'
              WHEN rating > 4.5 AND rating <= 5 THEN '(4.5, 5]' END AS bucket, CAST(price AS DOUBLE) AS x
  FROM g WHERE price IS NOT NULL),
q AS (SELECT bucket, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v WHERE bucket IS NOT NULL GROUP BY bucket)
SELECT q.bucket, n, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON q.bucket = v.bucket GROUP BY q.bucket, n, q1, median, q3"""

TOP_WARRANTIES_SQL = f"""{_G}, c AS (SELECT warranty, count(*) AS count FROM g WHERE warranty IS NOT NULL GROUP BY warranty)
SELECT CAST(row_number() OVER (ORDER BY count DESC, warranty) AS INTEGER) AS rank, warranty, count
FROM c ORDER BY count DESC, warranty LIMIT 10"""


def gold_preview(gold: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` gold rows in a total order (product, then every other column)."""
    return stats.preview(gold, [F.col(c).asc_nulls_last() for c in gold.columns], n)


def gold_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detail row gives at least one gold row, so the first detail rows hold the first gold rows."""
    gold = gold_rows(tables.bronze(spark, data_dir))
    first = gold_preview(gold.products.drop(ROWS))
    return gold_preview(left_enrich(first, gold.stats, "product_id").select(*GOLD_COLUMNS))


GOLD_PREVIEW_SQL = f"{_G} SELECT * FROM g ORDER BY " + ", ".join(
    f"{c} ASC NULLS LAST" for c, _ in _GOLD_TYPES
) + " LIMIT 5"
