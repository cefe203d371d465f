"""Catalog analytics over current products and the scrape history of prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.json import parse_payload
from vitrina.functions.scalar import breadcrumb_level
from vitrina.operators.basic import bronze_valid
from vitrina.operators.ranking import top_k_per_group
from vitrina.operators.stats import value_summary
from vitrina.plans import sqltext
from vitrina.plans.gold import GOLD_PRICE_FEATURES_LATEST_SQL, gold_price_features_latest
from vitrina.plans.silver import (
    PRODUCTS_ENRICHED_SQL,
    SPEC_ROWS_SQL,
    breadcrumb,
    products_enriched,
    spec_rows,
    valid_rows_sql,
)
from vitrina.sources import schemas, tables

PRICE_ONLY = T.StructType([T.StructField("data", T.StructType([T.StructField("gaPrice", T.StringType())]))])
STOCK_ONLY = T.StructType([T.StructField("data", T.StructType([T.StructField("is_in_stock", T.StringType())]))])
OBSERVATION_ORDER = ["scraped_at", "id"]


def price_observations(bronze: DataFrame) -> DataFrame:
    """Valid detail rows with a price: ``(commodity_id, id, scraped_at, price decimal(18,4))``."""
    price = parse_payload(F.col("raw_response"), PRICE_ONLY).getField("data").getField("gaPrice")
    obs = bronze_valid(bronze, "productDetail").select(
        "commodity_id", "id", "scraped_at", "batch_id", price.try_cast("decimal(18,4)").alias("price")
    )
    return obs.where(F.col("price").isNotNull())


def product_price_history(bronze: DataFrame) -> DataFrame:
    """Per product: observations, first and last price, range, distinct prices, first and last seen."""
    order = F.struct(*OBSERVATION_ORDER)
    return price_observations(bronze).groupBy("commodity_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.countDistinct("price").alias("distinct_prices"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
    )


def price_change_events(bronze: DataFrame, bucket: str = "hour") -> DataFrame:
    """One event per observation whose price differs from the product's previous observation."""
    return price_changes(bronze, bucket).drop("batch_id")


def with_previous(obs: DataFrame, value: str, bucket: str = "hour") -> DataFrame:
    """Add ``_previous``: the value of the product's preceding observation by ``(scraped_at, id)``.

    The previous observation is found without putting all of a product's rows in one window: rows are
    windowed per (product, time bucket), and the first row of a bucket takes the last value of the
    product's previous non-empty bucket, computed from one pre-aggregated row per bucket.
    """
    obs = obs.withColumn("_bucket", F.date_trunc(bucket, F.col("scraped_at")))
    in_bucket = Window.partitionBy("commodity_id", "_bucket").orderBy(*OBSERVATION_ORDER)
    obs = obs.withColumn("_prev", F.lag(value).over(in_bucket)).withColumn("_rn", F.row_number().over(in_bucket))
    last_per_bucket = obs.groupBy("commodity_id", "_bucket").agg(
        F.max_by(value, F.struct(*OBSERVATION_ORDER)).alias("_last")
    )
    by_bucket = Window.partitionBy("commodity_id").orderBy("_bucket")
    carried = last_per_bucket.select("commodity_id", "_bucket", F.lag("_last").over(by_bucket).alias("_carried"))
    joined = obs.join(carried, ["commodity_id", "_bucket"])
    previous = F.when(F.col("_rn") == 1, F.col("_carried")).otherwise(F.col("_prev"))
    return joined.withColumn("_previous", previous).drop("_bucket", "_prev", "_rn", "_carried")


def price_changes(bronze: DataFrame, bucket: str = "hour") -> DataFrame:
    """Price change events with the batch of the changed observation."""
    events = with_previous(price_observations(bronze), "price", bucket).select(
        "commodity_id", "id", "scraped_at", F.col("_previous").alias("previous_price"), "price", "batch_id"
    )
    events = events.where(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price")))
    prev_d, price_d = F.col("previous_price").cast("double"), F.col("price").cast("double")
    return events.withColumn(
        "change_pct", F.when(F.col("previous_price") != 0, (price_d - prev_d) / prev_d * 100.0)
    )


def stock_change_events(bronze: DataFrame, bucket: str = "hour") -> DataFrame:
    """One event each time a product's in-stock flag differs from its previous observation."""
    flag = parse_payload(F.col("raw_response"), STOCK_ONLY).getField("data").getField("is_in_stock")
    obs = bronze_valid(bronze, "productDetail").select(
        "commodity_id", "id", "scraped_at", flag.try_cast("boolean").alias("in_stock")
    ).where(F.col("in_stock").isNotNull())
    events = with_previous(obs, "in_stock", bucket).select(
        "commodity_id", "id", "scraped_at", F.col("_previous").alias("previous_in_stock"), "in_stock"
    )
    return events.where(F.col("previous_in_stock").isNotNull() & (F.col("in_stock") != F.col("previous_in_stock")))


def stock_change_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_change_events(tables.bronze(spark, data_dir))


def discount_leaders(products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most discounted current products per breadcrumb section."""
    candidates = products.where((F.col("discount_pct") > 0) & F.col("breadcrumb_section").isNotNull())
    ranked = top_k_per_group(candidates, ["breadcrumb_section"],
                             [F.col("discount_pct").desc(), F.col("product_id").asc()], k)
    return ranked.select("breadcrumb_section", "rank", "product_id", "name", "price", "original_price", "discount_pct")


def category_rollup(products: DataFrame) -> DataFrame:
    """Product counts and prices at each breadcrumb level, with subtotals and a grand total."""
    levels = ["breadcrumb_section", "breadcrumb_category", "breadcrumb_subcategory"]
    rolled = products.where(F.col("price") > 0).rollup(*levels).agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.grouping_id().alias("_gid"),
    )
    return rolled.select(
        (F.lit(3) - F.bit_count("_gid")).cast("int").alias("level"), *levels, "products", "avg_price", "max_price"
    )


def producer_summary(products: DataFrame) -> DataFrame:
    """Per producer: current products, median positive price, mean positive rating, in-stock share."""
    base = products.where(F.col("producer_id").isNotNull())
    stock = F.col("is_in_stock")
    counts = base.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(F.when(F.col("rating") > 0, F.col("rating"))).alias("avg_rating"),
        F.when(F.count(stock) > 0, F.count_if(stock == F.lit(True)) / F.count(stock)).alias("in_stock_share"),
    )
    medians = value_summary(base.where(F.col("price") > 0), ["producer_id"], "price", {"median_price": 0.5},
                            moments=False).select("producer_id", "median_price")
    return counts.join(medians, "producer_id", "left").select(
        "producer_id", "products", "median_price", "avg_rating", "in_stock_share"
    )


def in_stock_share_by_section(products: DataFrame) -> DataFrame:
    """Per section: products, in stock, out of stock, unknown, and the in-stock share of known ones."""
    s = F.col("is_in_stock")
    per = products.groupBy("breadcrumb_section").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(s == F.lit(True)).alias("in_stock"),
        F.count_if(s == F.lit(False)).alias("out_of_stock"),
        F.count_if(s.isNull()).alias("unknown"),
    )
    known = F.col("in_stock") + F.col("out_of_stock")
    return per.withColumn("share", F.when(known > 0, F.col("in_stock") / known))


def price_outliers_by_section(gold: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Products whose robust score ``0.6745·(price − median) / MAD`` exceeds ``threshold`` in size."""
    src = gold.select("product_id", "breadcrumb_section", F.col("price").cast("double").alias("price"))
    med = value_summary(src, ["breadcrumb_section"], "price", {"section_median": 0.5}, moments=False)
    dev = src.join(med.select("breadcrumb_section", "section_median"), "breadcrumb_section").withColumn(
        "_dev", F.abs(F.col("price") - F.col("section_median"))
    )
    mad = value_summary(dev, ["breadcrumb_section"], "_dev", {"_mad": 0.5}, moments=False)
    scored = dev.join(mad.select("breadcrumb_section", "_mad"), "breadcrumb_section").where(F.col("_mad") > 0)
    scored = scored.withColumn("score", 0.6745 * (F.col("price") - F.col("section_median")) / F.col("_mad"))
    return scored.where(F.abs(F.col("score")) > threshold).select(
        "product_id", "breadcrumb_section", "price", "section_median", "score"
    )


def spec_param_coverage(specs: DataFrame) -> DataFrame:
    """Per parameter name: products, mentions, distinct values and the most common value."""
    per_value = specs.groupBy("param_name", "param_value").agg(F.count(F.lit(1)).alias("_rows"))
    per_name = per_value.groupBy("param_name").agg(
        F.sum("_rows").alias("mentions"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min_by("param_value", F.struct((-F.col("_rows")).alias("r"), F.col("param_value").alias("v"))).alias("top_value"),
        F.max("_rows").alias("top_value_rows"),
    )
    products = specs.select("param_name", "product_id").distinct().groupBy("param_name").agg(
        F.count(F.lit(1)).alias("products")
    )
    return per_name.join(products, "param_name").select(
        "param_name", "products", "mentions", "distinct_values", "top_value", "top_value_rows"
    )


# ---------------------------------------------------------------- jobs


def product_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_price_history(tables.bronze(spark, data_dir))


def price_change_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_change_events(tables.bronze(spark, data_dir))


def discount_leaders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_leaders(products_enriched(tables.bronze(spark, data_dir)))


def category_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rollup(products_enriched(tables.bronze(spark, data_dir)))


def producer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return producer_summary(products_enriched(tables.bronze(spark, data_dir)))


def in_stock_share_by_section_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_stock_share_by_section(products_enriched(tables.bronze(spark, data_dir)))


def price_outliers_by_section_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_outliers_by_section(gold_price_features_latest(tables.bronze(spark, data_dir)))


def spec_param_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spec_param_coverage(spec_rows(tables.bronze(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_OBS = f"""obs AS (
  SELECT commodity_id, id, scraped_at, batch_id, {sqltext.as_decimal("j->>'$.data.gaPrice'")} AS price
  FROM (SELECT *, {sqltext.payload()} AS j FROM ({valid_rows_sql('productDetail')}))
  WHERE {sqltext.as_decimal("j->>'$.data.gaPrice'")} IS NOT NULL)"""

PRODUCT_PRICE_HISTORY_SQL = f"""WITH {_OBS}
SELECT commodity_id, count(*) AS observations,
  first(price ORDER BY scraped_at, id) AS first_price, last(price ORDER BY scraped_at, id) AS last_price,
  min(price) AS min_price, max(price) AS max_price, count(DISTINCT price) AS distinct_prices,
  min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM obs GROUP BY commodity_id"""

PRICE_CHANGE_EVENTS_SQL = f"""WITH {_OBS},
l AS (SELECT *, lag(price) OVER (PARTITION BY commodity_id ORDER BY scraped_at, id) AS previous_price FROM obs)
SELECT commodity_id, id, scraped_at, previous_price, price,
  CASE WHEN previous_price <> 0 THEN (CAST(price AS DOUBLE) - CAST(previous_price AS DOUBLE))
       / CAST(previous_price AS DOUBLE) * 100 END AS change_pct
FROM l WHERE previous_price IS NOT NULL AND price <> previous_price"""

_PE = f"pe AS ({PRODUCTS_ENRICHED_SQL})"

DISCOUNT_LEADERS_SQL = f"""WITH {_PE},
r AS (SELECT *, row_number() OVER (PARTITION BY breadcrumb_section ORDER BY discount_pct DESC, product_id) AS rank
      FROM pe WHERE discount_pct > 0 AND breadcrumb_section IS NOT NULL)
SELECT breadcrumb_section, CAST(rank AS INTEGER) AS rank, product_id, name, price, original_price, discount_pct
FROM r WHERE rank <= 5"""

CATEGORY_ROLLUP_SQL = f"""WITH {_PE}
SELECT CAST(3 - bit_count(CAST(GROUPING(breadcrumb_section, breadcrumb_category, breadcrumb_subcategory) AS INTEGER)) AS INTEGER) AS level,
  breadcrumb_section, breadcrumb_category, breadcrumb_subcategory,
  count(*) AS products, avg(price) AS avg_price, max(price) AS max_price
FROM pe WHERE price > 0
GROUP BY ROLLUP (breadcrumb_section, breadcrumb_category, breadcrumb_subcategory)"""

PRODUCER_SUMMARY_SQL = f"""WITH {_PE}
SELECT producer_id, count(*) AS products, median(price) FILTER (WHERE price > 0) AS median_price,
  avg(rating) FILTER (WHERE rating > 0) AS avg_rating,
  CASE WHEN count(is_in_stock) > 0 THEN count(*) FILTER (WHERE is_in_stock) / count(is_in_stock) END AS in_stock_share
FROM pe WHERE producer_id IS NOT NULL GROUP BY producer_id"""

IN_STOCK_SHARE_BY_SECTION_SQL = f"""WITH {_PE}
SELECT breadcrumb_section, count(*) AS products, count(*) FILTER (WHERE is_in_stock) AS in_stock,
  count(*) FILTER (WHERE NOT is_in_stock) AS out_of_stock, count(*) FILTER (WHERE is_in_stock IS NULL) AS unknown,
  CASE WHEN count(is_in_stock) > 0 THEN count(*) FILTER (WHERE is_in_stock) / count(is_in_stock) END AS share
FROM pe GROUP BY breadcrumb_section"""

PRICE_OUTLIERS_BY_SECTION_SQL = f"""WITH g AS ({GOLD_PRICE_FEATURES_LATEST_SQL}),
v AS (SELECT product_id, breadcrumb_section, CAST(price AS DOUBLE) AS price FROM g WHERE price IS NOT NULL),
m AS (SELECT breadcrumb_section, median(price) AS section_median FROM v GROUP BY 1),
d AS (SELECT v.*, section_median, abs(price - section_median) AS dev FROM v JOIN m USING (breadcrumb_section)),
mad AS (SELECT breadcrumb_section, median(dev) AS mad FROM d GROUP BY 1),
s AS (SELECT d.*, 0.6745 * (price - section_median) / mad AS score FROM d JOIN mad USING (breadcrumb_section) WHERE mad > 0)
SELECT product_id, breadcrumb_section, price, section_median, score FROM s WHERE abs(score) > 3.5"""

SPEC_PARAM_COVERAGE_SQL = f"""WITH sr AS ({SPEC_ROWS_SQL}),
pv AS (SELECT param_name, param_value, count(*) AS n FROM sr GROUP BY 1, 2),
top AS (SELECT param_name, param_value AS top_value, n AS top_value_rows,
               row_number() OVER (PARTITION BY param_name ORDER BY n DESC, param_value) AS r FROM pv)
SELECT sr.param_name, count(DISTINCT product_id) AS products, count(*) AS mentions,
  count(DISTINCT param_value) AS distinct_values, any_value(top_value) AS top_value, any_value(top_value_rows) AS top_value_rows
FROM sr JOIN top ON sr.param_name = top.param_name AND top.r = 1 GROUP BY sr.param_name"""


def section_price_by_batch(bronze: DataFrame) -> DataFrame:
    """Per scraping batch and breadcrumb section: priced detail responses and their median and mean price.

    Shows how a section's price level moves from run to run (repricing, promotions).
    """
    valid = bronze_valid(bronze, "productDetail").select("commodity_id", "raw_response", "batch_id")
    data = parse_payload(F.col("raw_response"), schemas.PRODUCT_DETAIL).getField("data")
    priced = valid.select(
        "batch_id",
        breadcrumb_level(breadcrumb(data, F.col("raw_response")), 0).alias("breadcrumb_section"),
        data.getField("gaPrice").try_cast("decimal(18,4)").cast("double").alias("price"),
    ).where((F.col("price") > 0) & F.col("breadcrumb_section").isNotNull())
    summary = value_summary(priced, ["batch_id", "breadcrumb_section"], "price", {"median_price": 0.5})
    return summary.select("batch_id", "breadcrumb_section", F.col("n").cast("long").alias("responses"),
                          "median_price", F.col("mean").alias("mean_price"))


def section_price_by_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return section_price_by_batch(tables.bronze(spark, data_dir))


SECTION_PRICE_BY_BATCH_SQL = f"""WITH v AS (
  SELECT batch_id, j->>'$.data.breadcrumb[0].category.name' AS breadcrumb_section,
         CAST({sqltext.as_decimal("j->>'$.data.gaPrice'")} AS DOUBLE) AS price
  FROM (SELECT *, {sqltext.payload()} AS j FROM ({valid_rows_sql('productDetail')})))
SELECT batch_id, breadcrumb_section, count(*) AS responses, median(price) AS median_price, avg(price) AS mean_price
FROM v WHERE price > 0 AND breadcrumb_section IS NOT NULL GROUP BY batch_id, breadcrumb_section"""


def price_change_by_batch(bronze: DataFrame) -> DataFrame:
    """Per batch: price changes seen, products that changed, rises, falls and the median change in %."""
    events = price_changes(bronze)
    counts = events.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("commodity_id").alias("products"),
        F.count_if(F.col("price") > F.col("previous_price")).alias("rises"),
        F.count_if(F.col("price") < F.col("previous_price")).alias("falls"),
    )
    medians = value_summary(events, ["batch_id"], "change_pct", {"median_change_pct": 0.5}, moments=False)
    return counts.join(medians.select("batch_id", "median_change_pct"), counts["batch_id"].eqNullSafe(medians["batch_id"]),
                       "left").select(counts["batch_id"], "changes", "products", "rises", "falls", "median_change_pct")


def price_change_by_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_change_by_batch(tables.bronze(spark, data_dir))


PRICE_CHANGE_BY_BATCH_SQL = f"""WITH {_OBS},
l AS (SELECT *, lag(price) OVER (PARTITION BY commodity_id ORDER BY scraped_at, id) AS previous_price FROM obs),
e AS (SELECT *, CASE WHEN previous_price <> 0 THEN (CAST(price AS DOUBLE) - CAST(previous_price AS DOUBLE))
                     / CAST(previous_price AS DOUBLE) * 100 END AS change_pct
      FROM l WHERE previous_price IS NOT NULL AND price <> previous_price)
SELECT batch_id, count(*) AS changes, count(DISTINCT commodity_id) AS products,
  count(*) FILTER (WHERE price > previous_price) AS rises, count(*) FILTER (WHERE price < previous_price) AS falls,
  median(change_pct) AS median_change_pct
FROM e GROUP BY batch_id"""


STOCK_CHANGE_EVENTS_SQL = f"""WITH obs AS (
  SELECT commodity_id, id, scraped_at, {sqltext.as_bool("j->>'$.data.is_in_stock'")} AS in_stock
  FROM (SELECT *, {sqltext.payload()} AS j FROM ({valid_rows_sql('productDetail')}))),
l AS (SELECT *, lag(in_stock) OVER (PARTITION BY commodity_id ORDER BY scraped_at, id) AS previous_in_stock
      FROM obs WHERE in_stock IS NOT NULL)
SELECT commodity_id, id, scraped_at, previous_in_stock, in_stock FROM l
WHERE previous_in_stock IS NOT NULL AND in_stock <> previous_in_stock"""
