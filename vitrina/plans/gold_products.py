"""Gold tables about products: one row per product, best sellers by section, and statistics by category.

``gold_product`` joins each product's current details with its review statistics and a summary of its
written reviews. The other two tables are built from the written ``gold_product``, so that payloads are
parsed once. Reviews shrink to one row per product before they are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.scalar import discount_pct
from vitrina.functions.text import normalize_whitespace
from vitrina.operators.basic import bronze_valid, typed
from vitrina.operators.dedup import latest_by_key
from vitrina.operators.ranking import top_k_per_group
from vitrina.operators.stats import value_summary
from vitrina.plans import sqltext
from vitrina.plans.silver import (
    LATEST,
    REVIEW_ELEMENTS_SQL,
    flat_product_sql,
    flat_stats_sql,
    flatten_products,
    flatten_stats,
    latest_valid_responses,
    latest_valid_sql,
    parsed_pages,
    unnest_reviews,
    write_flat_table,
)
from vitrina.sources import tables

DETAILS = ["product_id", "name", "price", "original_price"]
CATEGORY = ["breadcrumb_section", "breadcrumb_category", "breadcrumb_subcategory"]
MORE_DETAILS = ["producer_id", "eshop", "sales", "warranty", "rating", "in_stock"]
STATISTICS = ["avg_rating", "rating_count", "review_count", "recommendation_rate", "complaint_rate"]
BEST_SELLERS = 10


def written_reviews(bronze: DataFrame) -> DataFrame:
    """Per product: its reviews, those with text, mean stars and likes; a review counts once per product.

    Of repeated copies the one on the newest page counts, then the last one on that page.
    """
    pages = parsed_pages(bronze_valid(bronze, "reviews"), F.col("commodity_id").alias("product_id"), *LATEST)
    r = F.col("r")
    reviews = unnest_reviews(pages, ["product_id", *LATEST], with_position=True).select(
        "product_id", *LATEST, "pos",
        r.getField("name").alias("author"), r.getField("reviewDate").alias("review_date"), r.getField("commodityName").alias("product_name"),
        typed(r.getField("rating"), "double").alias("stars"), typed(r.getField("likeCount"), "int").alias("likes"),
        (F.coalesce(normalize_whitespace(r.getField("description")), F.lit("")) != "").alias("has_text"))
    current = latest_by_key(reviews, ["product_id", "author", "review_date", "product_name"], [*LATEST, "pos"],
                            values=["stars", "likes", "has_text"])
    return current.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("written_reviews"), F.count_if("has_text").alias("with_text"),
        F.avg("stars").alias("mean_stars"), F.sum("likes").alias("likes"))


def gold_product(bronze: DataFrame) -> DataFrame:
    """One row for each product with a valid detail response."""
    latest = latest_valid_responses(bronze)
    details = flatten_products(latest.where("endpoint = 'productDetail'"))
    stats = flatten_stats(latest.where("endpoint = 'reviewStats'")).select("product_id", *STATISTICS)
    joined = details.join(stats, "product_id", "left").join(written_reviews(bronze), "product_id", "left")
    discount = discount_pct(F.col("original_price").cast("double"), F.col("price").cast("double"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("written_reviews", "with_text", "likes")]
    return joined.select(*DETAILS, discount.alias("discount_pct"), *CATEGORY, *MORE_DETAILS, *STATISTICS,
                         counts[0], counts[1], "mean_stars", counts[2])


def gold_top_product(products: DataFrame) -> DataFrame:
    """The best-selling products of each section."""
    sold = products.where(F.col("breadcrumb_section").isNotNull() & F.col("sales").isNotNull())
    top = top_k_per_group(sold, ["breadcrumb_section"], [F.col("sales").desc(), F.col("product_id").asc()], BEST_SELLERS)
    return top.select("breadcrumb_section", F.col("rank").cast("int").alias("rank"), "product_id", "name", "sales", "price",
                      "discount_pct", "in_stock", "avg_rating", "review_count")


def gold_category_stats(products: DataFrame) -> DataFrame:
    """Range, availability, prices, ratings and best seller of every category; NULL is a category of its own."""
    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole != 0, part / whole)

    rated = F.when(F.col("avg_rating").isNotNull(), F.col("rating_count"))
    by_sales = F.when(F.col("sales").isNotNull(), F.struct("sales", -F.col("product_id").cast("long")))
    stats = products.groupBy(*CATEGORY).agg(
        F.count(F.lit(1)).alias("products"), ratio(F.count_if("in_stock"), F.count("in_stock")).alias("in_stock_share"),
        F.count_if(F.col("discount_pct") > 0).alias("discounted"),
        ratio(F.sum(F.col("avg_rating") * rated), F.sum(rated)).alias("avg_rating"),
        F.sum("written_reviews").alias("written_reviews"), F.max_by("product_id", by_sales).alias("top_product_id"))
    prices = value_summary(products.where("price > 0"), CATEGORY, "price", {"median_price": 0.5}, moments=False)
    prices = prices.select("median_price", *[F.col(c).alias(f"_{c}") for c in CATEGORY])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CATEGORY])
    return stats.join(prices, same, "left").select(
        *CATEGORY, "products", "in_stock_share", "median_price", "discounted", "avg_rating", "written_reviews", "top_product_id")


def gold_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild table ``gold_product`` from bronze and return it."""
    return write_flat_table(spark, gold_product(tables.bronze(spark, data_dir)), "gold_product")


def gold_top_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild tables ``gold_product`` and ``gold_top_product`` and return the latter."""
    return write_flat_table(spark, gold_top_product(gold_product_job(spark, data_dir)), "gold_top_product")


def gold_category_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild tables ``gold_product`` and ``gold_category_stats`` and return the latter."""
    return write_flat_table(spark, gold_category_stats(gold_product_job(spark, data_dir)), "gold_category_stats")


# ---------------------------------------------------------------- reference SQL (DuckDB)

GOLD_PRODUCT_SQL = f"""
WITH p AS ({flat_product_sql(latest_valid_sql('productDetail'))}),
s AS ({flat_stats_sql(latest_valid_sql('reviewStats'))}),
e AS ({REVIEW_ELEMENTS_SQL}),
k AS (
  SELECT commodity_id AS product_id, r,
    row_number() OVER (PARTITION BY commodity_id, r->>'$.name', r->>'$.reviewDate', r->>'$.commodityName'
                       ORDER BY scraped_at DESC, id DESC, pos DESC) AS rn
  FROM e WHERE http_status = 200),
w AS (
  SELECT product_id, count(*) AS written_reviews,
    count(*) FILTER (WHERE regexp_replace(r->>'$.description', '[ \\t\\n\\r\\f\\v]+', '', 'g') <> '') AS with_text,
    avg({sqltext.as_double("r->>'$.rating'")}) AS mean_stars, sum({sqltext.as_int("r->>'$.likeCount'")}) AS likes
  FROM k WHERE rn = 1 GROUP BY product_id)
SELECT p.product_id, p.name, p.price, p.original_price,
  CASE WHEN p.original_price > 0 THEN (p.original_price::DOUBLE - p.price::DOUBLE) / p.original_price::DOUBLE * 100 END AS discount_pct,
  p.breadcrumb_section, p.breadcrumb_category, p.breadcrumb_subcategory, p.producer_id, p.eshop, p.sales, p.warranty,
  p.rating, p.in_stock, s.avg_rating, s.rating_count, s.review_count, s.recommendation_rate, s.complaint_rate,
  coalesce(w.written_reviews, 0) AS written_reviews, coalesce(w.with_text, 0) AS with_text, w.mean_stars,
  coalesce(w.likes, 0)::BIGINT AS likes
FROM p LEFT JOIN s USING (product_id) LEFT JOIN w USING (product_id)
"""

GOLD_TOP_PRODUCT_SQL = f"""
SELECT breadcrumb_section, row_number() OVER (PARTITION BY breadcrumb_section ORDER BY sales DESC, product_id)::INTEGER AS rank,
  product_id, name, sales, price, discount_pct, in_stock, avg_rating, review_count
FROM ({GOLD_PRODUCT_SQL}) WHERE breadcrumb_section IS NOT NULL AND sales IS NOT NULL QUALIFY rank <= 10
"""

GOLD_CATEGORY_STATS_SQL = f"""
SELECT breadcrumb_section, breadcrumb_category, breadcrumb_subcategory, count(*) AS products,
  avg(in_stock::INTEGER) AS in_stock_share, median(price::DOUBLE) FILTER (WHERE price > 0) AS median_price,
  count(*) FILTER (WHERE discount_pct > 0) AS discounted,
  sum(g.avg_rating * rating_count) / nullif(sum(rating_count) FILTER (WHERE g.avg_rating IS NOT NULL), 0) AS avg_rating,
  sum(written_reviews)::BIGINT AS written_reviews,
  (list(product_id ORDER BY sales DESC, product_id) FILTER (WHERE sales IS NOT NULL))[1] AS top_product_id
FROM ({GOLD_PRODUCT_SQL}) g GROUP BY ALL
"""
