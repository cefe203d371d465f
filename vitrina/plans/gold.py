"""Gold price-feature tables.

``gold_price_features`` follows the flat silver layer: every priced, categorised product row is
paired with every statistics row of the same product, so repeated fetches multiply. It is built
from the written silver tables (read by name), which keeps the payload parse out of the gold plan:
in one lazy plan Catalyst would copy ``from_json`` into each pushed-down predicate.

``gold_price_features_latest`` keeps one row per product from its latest valid responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators.basic import bronze_valid, left_enrich, left_enrich_repeated, priced_products
from vitrina.operators.dedup import latest_by_key
from vitrina.plans.silver import (
    LATEST,
    SILVER_PRODUCT_SQL,
    SILVER_REVIEW_STATS_SQL,
    flat_product_sql,
    flat_stats_sql,
    flatten_products,
    flatten_stats,
    latest_valid_sql,
    silver_product,
    silver_review_stats,
    write_flat_table,
)
from vitrina.session import snapshot_path
from vitrina.sources import schemas, tables
from vitrina.sources.files import csv_export, csv_scan

GOLD_COLUMNS = [
    "product_id", "price", "name", "breadcrumb_section", "breadcrumb_category",
    "breadcrumb_subcategory", "producer_id", "eshop", "sales", "warranty", "spec_summary", "rating",
    "in_stock", "review_count", "avg_rating", "recommendation_rate", "complaint_rate",
]
STATS_FEATURES = ["product_id", "review_count", "avg_rating", "recommendation_rate", "complaint_rate"]


def gold_price_features(products: DataFrame, stats: DataFrame) -> DataFrame:
    """Priced, categorised product rows left-joined to their review statistics."""
    pairs = left_enrich_repeated(priced_products(products), stats.select(*STATS_FEATURES), "product_id")
    return pairs.select(*GOLD_COLUMNS)


def gold_price_features_by_batch(bronze: DataFrame) -> DataFrame:
    """`gold_price_features_latest` with the ``batch_id`` of each product's detail response."""
    def latest(endpoint: str, *values: str) -> DataFrame:
        return latest_by_key(bronze_valid(bronze, endpoint), ["commodity_id"], LATEST, values=["raw_response", *values])

    products = flatten_products(latest("productDetail", "batch_id"), "batch_id")
    stats = flatten_stats(latest("reviewStats"))
    return left_enrich(priced_products(products), stats.select(*STATS_FEATURES), "product_id").select(*GOLD_COLUMNS, "batch_id")


def gold_price_features_latest(bronze: DataFrame) -> DataFrame:
    """One row per product from its latest valid detail and statistics responses.

    The latest row is chosen on the raw text first and only the survivors are parsed.
    """
    return gold_price_features_by_batch(bronze).drop("batch_id")


def gold_price_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver product and statistics tables, then table ``gold_ml_price_features``."""
    b = tables.bronze(spark, data_dir)
    products = write_flat_table(spark, silver_product(b), "silver_product")
    stats = write_flat_table(spark, silver_review_stats(b), "silver_review_stats")
    gold = gold_price_features(products, stats)
    return write_flat_table(spark, gold, "gold_ml_price_features")


def gold_price_features_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_price_features_latest(tables.bronze(spark, data_dir))


def gold_csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current price features of each product as CSV and load them with the declared schema."""
    path = snapshot_path(spark, "gold_price_features_csv")
    csv_export(gold_price_features_latest(tables.bronze(spark, data_dir)), path)
    return csv_scan(spark, path, schemas.GOLD)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_GOLD_SELECT = """
SELECT p.product_id, p.price, p.name, p.breadcrumb_section, p.breadcrumb_category, p.breadcrumb_subcategory,
  p.producer_id, p.eshop, p.sales, p.warranty, p.spec_summary, p.rating, p.in_stock,
  s.review_count, s.avg_rating, s.recommendation_rate, s.complaint_rate
FROM p LEFT JOIN s ON p.product_id = s.product_id
WHERE p.price > 0 AND p.breadcrumb_section IS NOT NULL
"""

GOLD_PRICE_FEATURES_SQL = f"WITH p AS ({SILVER_PRODUCT_SQL}), s AS ({SILVER_REVIEW_STATS_SQL}) {_GOLD_SELECT}"

GOLD_PRICE_FEATURES_LATEST_SQL = (
    f"WITH p AS ({flat_product_sql(latest_valid_sql('productDetail'))}), "
    f"s AS ({flat_stats_sql(latest_valid_sql('reviewStats'))}) {_GOLD_SELECT}"
)
