"""Health checks over the bronze log: failures, gaps, orphans, invalid payloads and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.json import is_json_object, json_path, parse_payload
from vitrina.functions.scalar import batch_start
from vitrina.functions.text import COMMODITIES_NUMBER, first_capture
from vitrina.operators.dedup import latest_by_key
from vitrina.operators.ranking import top_k
from vitrina.plans import sqltext
from vitrina.session import snapshot_path
from vitrina.sources import tables

PAGE_SIZE = 100

# Top-level parts of a payload kept as JSON text, for shape checks.
PAYLOAD_PARTS = T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("self", T.StructType([T.StructField("href", T.StringType())])),
    T.StructField("value", T.StringType()),
])
#: Parts that are NULL unless they are a JSON object and a JSON array; text that looks like one is neither.
PAYLOAD_SHAPE = T.StructType([
    T.StructField("data", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("value", T.ArrayType(T.StringType())),
])


def failed_calls_retry(bronze: DataFrame) -> DataFrame:
    """Products whose latest detail or statistics call failed (no 200, or no payload)."""
    calls = bronze.where(F.col("endpoint").isin("productDetail", "reviewStats")).select(
        "commodity_id", "endpoint", "source_url", "http_status", "scraped_at", "batch_id", "id",
        F.col("raw_response").isNotNull().alias("_has_payload"),
    )
    latest = latest_by_key(calls, ["commodity_id", "endpoint"], ["scraped_at", "id"],
                           values=["source_url", "http_status", "scraped_at", "batch_id", "_has_payload"])
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200) | ~F.col("_has_payload")
    return latest.where(failed).select("commodity_id", "endpoint", "source_url", "http_status", "scraped_at", "batch_id")


def incomplete_pagination(bronze: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Review fetches whose stored pages do not cover the announced total."""
    good = (F.col("http_status") == 200) & F.col("raw_response").isNotNull()
    pages = bronze.where(F.col("endpoint") == "reviews").select(
        "batch_id", "source_url", "commodity_id",
        F.when(good, json_path(F.col("raw_response"), "$.paging.size").try_cast("bigint")).alias("_size"),
        F.when(good, json_path(F.col("request_params"), "$.offset").try_cast("int")).alias("_offset"),
    )
    per = pages.groupBy("batch_id", "source_url").agg(
        F.min("commodity_id").alias("commodity_id"),
        F.coalesce(F.max("_size"), F.lit(0)).cast("long").alias("total"),
        F.countDistinct("_offset").alias("present_pages"),
    )
    per = per.withColumn("expected_pages", F.greatest(F.lit(1), F.ceil(F.col("total") / page_size)).cast("long"))
    return per.where(F.col("present_pages") < F.col("expected_pages")).select(
        "batch_id", "source_url", "commodity_id", "total", "expected_pages", "present_pages"
    )


def orphan_bronze_rows(bronze: DataFrame, queue: DataFrame) -> DataFrame:
    """Bronze rows whose URL is not queued, or whose queued product id is missing or different."""
    q = queue.select(F.col("url").alias("source_url"), F.col("commodity_id").alias("queue_commodity_id"),
                     F.lit(True).alias("_queued"))
    joined = bronze.select("id", "commodity_id", "source_url").join(q, "source_url", "left")
    reason = (
        F.when(F.col("_queued").isNull(), F.lit("url_not_queued"))
        .when(F.col("queue_commodity_id").isNull(), F.lit("queue_id_missing"))
        .when(F.col("queue_commodity_id") != F.col("commodity_id"), F.lit("id_mismatch"))
    )
    return joined.select("id", "commodity_id", "source_url", "queue_commodity_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def quarantine_reason() -> F.Column:
    """First reason a bronze row is unusable, or NULL for a valid row."""
    parts = parse_payload(F.col("raw_response"), PAYLOAD_PARTS)
    shape = parse_payload(F.col("raw_response"), PAYLOAD_SHAPE)
    data = parts.getField("data")
    ep = F.col("endpoint")
    detail_id = json_path(data, "$.id").try_cast("int")
    href_id = first_capture(parts.getField("self").getField("href"), COMMODITIES_NUMBER).try_cast("int")
    payload_id = F.when(ep == "productDetail", detail_id).otherwise(href_id)
    no_data = (ep == "productDetail") & shape.getField("data").isNull()
    no_array = (ep == "reviews") & shape.getField("value").isNull()
    return (
        F.when(F.col("http_status").isNull(), F.lit("transport_failure"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("raw_response").isNull(), F.lit("empty_payload"))
        .when(~is_json_object(F.col("raw_response")), F.lit("invalid_json"))
        .when(no_data, F.lit("no_data"))
        .when(payload_id.isNull() | (payload_id != F.col("commodity_id")), F.lit("id_mismatch"))
        .when(no_array, F.lit("no_reviews_array"))
    )


def bronze_with_reasons(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


def bronze_quarantine(bronze: DataFrame) -> DataFrame:
    return bronze_with_reasons(bronze).select("id", "commodity_id", "endpoint", "batch_id", "reason")


def late_bronze_rows(bronze: DataFrame) -> DataFrame:
    """Rows stamped before the start of their own batch, with the lag in whole seconds."""
    start = batch_start(F.col("batch_id"))
    late = bronze.select("id", "commodity_id", "batch_id", "scraped_at", start.alias("_start")).where(
        F.col("_start").isNotNull() & (F.col("scraped_at") < F.col("_start"))
    )
    lag = F.floor((F.unix_micros("_start") - F.unix_micros("scraped_at")) / 1_000_000).cast("long")
    return late.select("id", "commodity_id", "batch_id", "scraped_at", lag.alias("lag_seconds"))


def batch_endpoint_health(bronze: DataFrame) -> DataFrame:
    """Call outcomes per (batch, endpoint)."""
    s, payload = F.col("http_status"), F.col("raw_response")
    per = bronze.groupBy("batch_id", "endpoint").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if((s == 200) & payload.isNotNull()).alias("ok"),
        F.count_if(s.isNull()).alias("transport_failures"),
        F.count_if(s.isNotNull() & (s != 200)).alias("http_errors"),
        F.count_if((s == 200) & payload.isNull()).alias("empty_ok"),
    )
    return per.withColumn("success_rate", (F.col("ok") / F.col("calls")).cast("double"))


def top_products_by_calls(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most bronze rows and their share of all rows."""
    total = bronze.agg(F.count(F.lit(1))).scalar()
    per = bronze.groupBy("commodity_id").agg(F.count(F.lit(1)).alias("calls"))
    ranked = top_k(per, [F.col("calls").desc(), F.col("commodity_id").asc()], k)
    return ranked.select("rank", "commodity_id", "calls", (F.col("calls") / total).cast("double").alias("share"))


def product_first_seen(bronze: DataFrame) -> DataFrame:
    """Per product: first and last scrape time and batch, batches and distinct source URLs."""
    return bronze.groupBy("commodity_id").agg(
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.countDistinct("batch_id").alias("batches"),
        F.countDistinct("source_url").alias("urls"),
    )


# ---------------------------------------------------------------- jobs


def failed_calls_retry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_calls_retry(tables.bronze(spark, data_dir))


def incomplete_pagination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return incomplete_pagination(tables.bronze(spark, data_dir))


def orphan_bronze_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_bronze_rows(tables.bronze(spark, data_dir), tables.url_queue(spark, data_dir))


def bronze_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unusable bronze rows (all columns and reason) to a quarantine dataset; return the summary."""
    path = snapshot_path(spark, "bronze_quarantine")
    bronze_with_reasons(tables.bronze(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("id", "commodity_id", "endpoint", "batch_id", "reason")


def late_bronze_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_bronze_rows(tables.bronze(spark, data_dir))


def batch_endpoint_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_endpoint_health(tables.bronze(spark, data_dir))


def top_products_by_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_calls(tables.bronze(spark, data_dir))


def product_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_first_seen(tables.bronze(spark, data_dir))



# ---------------------------------------------------------------- reference SQL (DuckDB)

FAILED_CALLS_RETRY_SQL = """
SELECT commodity_id, endpoint, source_url, http_status, scraped_at, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY commodity_id, endpoint ORDER BY scraped_at DESC, id DESC) AS rn
  FROM bronze_raw_responses WHERE endpoint IN ('productDetail', 'reviewStats'))
WHERE rn = 1 AND (http_status IS NULL OR http_status <> 200 OR raw_response IS NULL)"""

INCOMPLETE_PAGINATION_SQL = f"""WITH p AS (
  SELECT batch_id, source_url, commodity_id,
    CASE WHEN http_status = 200 AND raw_response IS NOT NULL
         THEN {sqltext.as_bigint(sqltext.payload() + "->>'$.paging.size'")} END AS size,
    CASE WHEN http_status = 200 AND raw_response IS NOT NULL
         THEN {sqltext.as_int(sqltext.payload('request_params') + "->>'$.offset'")} END AS page_offset
  FROM bronze_raw_responses WHERE endpoint = 'reviews'),
f AS (SELECT batch_id, source_url, min(commodity_id) AS commodity_id, coalesce(max(size), 0) AS total,
             count(DISTINCT page_offset) AS present_pages FROM p GROUP BY batch_id, source_url)
SELECT batch_id, source_url, commodity_id, total, greatest(1, CAST(ceil(total / 100) AS BIGINT)) AS expected_pages,
  present_pages FROM f WHERE present_pages < greatest(1, CAST(ceil(total / 100) AS BIGINT))"""

ORPHAN_BRONZE_ROWS_SQL = """
SELECT b.id, b.commodity_id, b.source_url, q.commodity_id AS queue_commodity_id,
  CASE WHEN q.url IS NULL THEN 'url_not_queued' WHEN q.commodity_id IS NULL THEN 'queue_id_missing'
       WHEN q.commodity_id <> b.commodity_id THEN 'id_mismatch' END AS reason
FROM bronze_raw_responses b LEFT JOIN url_queue q ON q.url = b.source_url
WHERE q.url IS NULL OR q.commodity_id IS NULL OR q.commodity_id <> b.commodity_id"""

_DETAIL_ID = sqltext.as_int("j->>'$.data.id'")
_HREF_NUMBER = sqltext.as_int(sqltext.first_capture("j->>'$.self.href'", r"commodities/(\d+)"))
_PAYLOAD_ID = f"CASE WHEN endpoint = 'productDetail' THEN {_DETAIL_ID} ELSE {_HREF_NUMBER} END"

BRONZE_QUARANTINE_SQL = f"""WITH b AS (SELECT *, {sqltext.payload()} AS j FROM bronze_raw_responses),
r AS (SELECT id, commodity_id, endpoint, batch_id,
  CASE WHEN http_status IS NULL THEN 'transport_failure'
       WHEN http_status <> 200 THEN 'http_error'
       WHEN raw_response IS NULL THEN 'empty_payload'
       WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'invalid_json'
       WHEN endpoint = 'productDetail' AND coalesce(json_type(j->'$.data'), 'NULL') <> 'OBJECT' THEN 'no_data'
       WHEN ({_PAYLOAD_ID}) IS NULL OR ({_PAYLOAD_ID}) <> commodity_id THEN 'id_mismatch'
       WHEN endpoint = 'reviews' AND coalesce(json_type(j->'$.value'), 'NULL') <> 'ARRAY' THEN 'no_reviews_array'
  END AS reason FROM b)
SELECT * FROM r WHERE reason IS NOT NULL"""

LATE_BRONZE_ROWS_SQL = """WITH b AS (
  SELECT id, commodity_id, batch_id, scraped_at,
    CASE WHEN regexp_full_match(batch_id, '[0-9]{8}T[0-9]{6}Z')
         THEN timezone('UTC', try_strptime(batch_id, '%Y%m%dT%H%M%SZ')) END AS start
  FROM bronze_raw_responses)
SELECT id, commodity_id, batch_id, scraped_at,
  CAST(floor((epoch_us(start) - epoch_us(scraped_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM b WHERE start IS NOT NULL AND scraped_at < start"""

BATCH_ENDPOINT_HEALTH_SQL = """
SELECT batch_id, endpoint, count(*) AS calls,
  count(*) FILTER (WHERE http_status = 200 AND raw_response IS NOT NULL) AS ok,
  count(*) FILTER (WHERE http_status IS NULL) AS transport_failures,
  count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS http_errors,
  count(*) FILTER (WHERE http_status = 200 AND raw_response IS NULL) AS empty_ok,
  count(*) FILTER (WHERE http_status = 200 AND raw_response IS NOT NULL) / count(*) AS success_rate
FROM bronze_raw_responses GROUP BY batch_id, endpoint"""

TOP_PRODUCTS_BY_CALLS_SQL = """WITH c AS (SELECT commodity_id, count(*) AS calls FROM bronze_raw_responses GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, commodity_id) AS INTEGER) AS rank, commodity_id, calls,
  calls / (SELECT count(*) FROM bronze_raw_responses) AS share
FROM c ORDER BY calls DESC, commodity_id LIMIT 10"""

PRODUCT_FIRST_SEEN_SQL = """
SELECT commodity_id, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at,
  min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(DISTINCT batch_id) AS batches,
  count(DISTINCT source_url) AS urls
FROM bronze_raw_responses GROUP BY commodity_id"""
