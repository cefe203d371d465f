"""What the pipeline should hold but doesn't: missing calls, lost pages, values outside their ranges.

``missing_calls_plan`` lists the requests of a repair run. ``lost_pages`` follows every page to the gold
table and names the step that lost its product. ``silver_dictionary_check`` counts silver values outside
the ranges that their columns are documented to have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.json import json_path, parse_payload
from vitrina.functions.text import url_product_id
from vitrina.plans import sqltext
from vitrina.plans.discovery import sitemap_resolve
from vitrina.plans.ingest import latest_tokens, request_plan, review_totals
from vitrina.plans.monitoring import BRONZE_QUARANTINE_SQL, PAYLOAD_SHAPE, quarantine_reason
from vitrina.plans.silver import (
    SILVER_PRODUCT_SQL,
    SILVER_REVIEW_SQL,
    SILVER_REVIEW_STATS_SQL,
    flatten_products,
    latest_valid_responses,
    silver_product,
    silver_review,
    silver_review_stats,
)
from vitrina.sources import tables


def review_offset() -> Column:
    """First review that a call asks for; NULL for calls of other endpoints."""
    return F.when(F.col("endpoint") == "reviews", json_path(F.col("request_params"), "$.offset").try_cast("bigint"))


def missing_calls_plan(bronze: DataFrame, queue: DataFrame, pages: DataFrame) -> DataFrame:
    """Calls without a usable stored response, for every product fetched or marked as processed.

    Calls are counted as present whichever run stored them, so a plan carried out in full leaves none.
    """
    fetched = bronze.select("commodity_id", F.col("source_url").alias("url"))
    done = queue.where("processed AND commodity_id IS NOT NULL").select("commodity_id", "url")
    products = fetched.unionByName(done).groupBy("commodity_id").agg(F.min("url").alias("url"))
    needed = request_plan(products, review_totals(bronze), latest_tokens(pages)).withColumn("offset", review_offset())
    usable = bronze.where(quarantine_reason().isNull()).select("commodity_id", "endpoint", review_offset().alias("offset")).distinct()
    there = [needed[c] == usable[c] for c in ("commodity_id", "endpoint")] + [needed["offset"].eqNullSafe(usable["offset"])]
    return needed.join(usable, there, "left_anti").select("commodity_id", "source_url", "endpoint", "request_params")


def product_losses(bronze: DataFrame) -> DataFrame:
    """``(commodity_id, lost_at)`` for every fetched product; NULL for those in the current gold table."""
    latest = latest_valid_responses(bronze).where("endpoint = 'productDetail'")
    has_data = parse_payload(F.col("raw_response"), PAYLOAD_SHAPE).getField("data").isNotNull()
    details = flatten_products(latest.withColumn("has_data", has_data), "has_data").select(
        F.col("product_id").alias("commodity_id"), "has_data", "price", "breadcrumb_section")
    lost_at = (F.when(F.col("has_data").isNull(), "no_valid_detail").when(~F.col("has_data"), "no_data")
               .when(F.coalesce(F.col("price"), F.lit(0)) <= 0, "no_price").when(F.col("breadcrumb_section").isNull(), "no_section"))
    fetched = bronze.select("commodity_id").distinct()
    return fetched.join(details, "commodity_id", "left").select("commodity_id", lost_at.alias("lost_at"), F.lit(True).alias("fetched"))


def lost_pages(docs: DataFrame, queue: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every listed or queued page, and the first step at which its product was lost."""
    listed = sitemap_resolve(docs).where("url IS NOT NULL").select("url").distinct().withColumn("listed", F.lit(True))
    queued = queue.select("url", "commodity_id", F.lit(True).alias("queued"))
    found = queued.join(listed, "url", "full_outer").select(
        "url", F.coalesce("commodity_id", url_product_id("url")).alias("commodity_id"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("listed", "queued")])
    lost_at = (F.when(F.col("commodity_id").isNull(), "no_product_id").when(F.col("fetched").isNull(), "not_fetched")
               .otherwise(F.col("lost_at")))
    return found.join(product_losses(bronze), "commodity_id", "left").select("url", "commodity_id", "listed", "queued", lost_at.alias("lost_at"))


def range_check(df: DataFrame, table: str, rules: dict[str, tuple[Column, Column]]) -> DataFrame:
    """For each column, how many rows have a value to check and how many of them break the rule.

    ``rules`` gives two conditions for each column: whether there is a value, and whether it is right.
    """
    counts = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.count_if(given).alias("checked"),
                       F.count_if(given & ~right).alias("violations")) for name, (given, right) in rules.items()]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def silver_dictionary_check(products: DataFrame, stats: DataFrame, reviews: DataFrame) -> DataFrame:
    """Values of the flat silver tables outside their documented ranges; one row per rule."""
    def between(name: str, low: float, high: float) -> tuple[Column, Column]:
        return F.col(name).isNotNull(), F.col(name).between(low, high)

    prices = F.col("original_price").isNotNull() & F.col("price").isNotNull(), F.col("original_price") > F.col("price")
    shares = {name: between(name, 0, 1) for name in ("recommendation_rate", "complaint_rate")}
    return (range_check(products, "silver_product", {"rating": between("rating", 0, 5), "original_price": prices})
            .unionByName(range_check(stats, "silver_review_stats", {"avg_rating": between("avg_rating", 0, 5)} | shares))
            .unionByName(range_check(reviews, "silver_review", {"rating": between("rating", 1, 5)})))


def missing_calls_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_calls_plan(tables.bronze(spark, data_dir), tables.url_queue(spark, data_dir), tables.home_pages(spark, data_dir))


def lost_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lost_pages(tables.sitemap_docs(spark, data_dir), tables.url_queue(spark, data_dir), tables.bronze(spark, data_dir))


def silver_dictionary_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = tables.bronze(spark, data_dir)
    return silver_dictionary_check(silver_product(bronze), silver_review_stats(bronze), silver_review(bronze))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_OFFSET = sqltext.as_bigint("request_params::JSON->>'$.offset'")

MISSING_CALLS_PLAN_SQL = f"""
WITH products AS (
  SELECT commodity_id, min(url) AS url FROM (
    SELECT commodity_id, source_url AS url FROM bronze_raw_responses
    UNION ALL SELECT commodity_id, url FROM url_queue WHERE processed AND commodity_id IS NOT NULL) GROUP BY 1),
home AS (SELECT coalesce(regexp_extract(html, 'ucik=(u_[a-z0-9_]+)', 1), '') AS ucik,
                coalesce(regexp_extract(html, 'pgrik=(p_[a-z0-9_]+)', 1), '') AS pgrik
         FROM home_pages ORDER BY fetched_at DESC, session_id DESC LIMIT 1),
totals AS (
  SELECT commodity_id, arg_max(coalesce({sqltext.as_bigint("raw_response::JSON->>'$.paging.size'")}, 0), (scraped_at, id)) AS total
  FROM bronze_raw_responses WHERE endpoint = 'reviews' AND http_status = 200 AND raw_response IS NOT NULL GROUP BY 1),
needed AS (
  SELECT commodity_id, url, 'productDetail' AS endpoint, NULL::BIGINT AS first, '{{}}' AS request_params FROM products
  UNION ALL SELECT commodity_id, url, 'reviewStats', NULL,
    '{{"ucik":' || to_json(coalesce((SELECT ucik FROM home), '')) || ',"pgrik":' || to_json(coalesce((SELECT pgrik FROM home), '')) || '}}'
  FROM products
  UNION ALL SELECT commodity_id, url, 'reviews', first, '{{"limit":100,"offset":' || first || '}}'
  FROM (SELECT p.*, unnest(range(0, greatest(coalesce(total, 0), 1), 100)) AS first FROM products p LEFT JOIN totals USING (commodity_id))),
usable AS (
  SELECT commodity_id, endpoint, CASE WHEN endpoint = 'reviews' THEN {_OFFSET} END AS first
  FROM bronze_raw_responses WHERE id NOT IN (SELECT id FROM ({BRONZE_QUARANTINE_SQL})))
SELECT commodity_id, url AS source_url, endpoint, request_params FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.commodity_id = n.commodity_id AND u.endpoint = n.endpoint AND u.first IS NOT DISTINCT FROM n.first)
"""


def _range_sql(table: str, column: str, given: str, right: str, rows: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER (WHERE {given}) AS checked, "
            f"count(*) FILTER (WHERE ({given}) AND NOT ({right})) AS violations FROM ({rows})")


SILVER_DICTIONARY_CHECK_SQL = " UNION ALL ".join([
    _range_sql("silver_product", "rating", "rating IS NOT NULL", "rating BETWEEN 0 AND 5", SILVER_PRODUCT_SQL),
    _range_sql("silver_product", "original_price", "original_price IS NOT NULL AND price IS NOT NULL", "original_price > price", SILVER_PRODUCT_SQL),
    _range_sql("silver_review_stats", "avg_rating", "avg_rating IS NOT NULL", "avg_rating BETWEEN 0 AND 5", SILVER_REVIEW_STATS_SQL),
    _range_sql("silver_review_stats", "recommendation_rate", "recommendation_rate IS NOT NULL", "recommendation_rate BETWEEN 0 AND 1", SILVER_REVIEW_STATS_SQL),
    _range_sql("silver_review_stats", "complaint_rate", "complaint_rate IS NOT NULL", "complaint_rate BETWEEN 0 AND 1", SILVER_REVIEW_STATS_SQL),
    _range_sql("silver_review", "rating", "rating IS NOT NULL", "rating BETWEEN 1 AND 5", SILVER_REVIEW_SQL),
])
