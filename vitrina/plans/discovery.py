"""URL discovery and queue maintenance.

The queue is a table keyed by URL. Parquet tables have no in-place update, so every operation that
changes the queue returns the next snapshot, and jobs write it to a fresh path (never over the
snapshot they read). Each operation is idempotent: applying it to its own output changes nothing.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import PRODUCT_URL_ID, first_capture, url_product_id
from vitrina.operators.ranking import top_k, with_global_position
from vitrina.plans import sqltext
from vitrina.session import snapshot_path
from vitrina.sources import schemas, tables
from vitrina.sources.files import add_column_if_missing
from vitrina.sources.sitemap import sitemap_parse

log = logging.getLogger(__name__)

# Time stamp given to URLs discovered by the stored sitemap run.
DISCOVERY_RUN_AT = datetime(2026, 3, 30, 0, 0, 0)
BATCH_SIZE = 20000
PENDING_PREVIEW = 50


def queue_order() -> list[Column]:
    """Oldest first (NULL times last), ties by URL in code-point order: a total order on the queue."""
    return [F.col("created_at").asc_nulls_last(), F.col("url").asc()]


# ---------------------------------------------------------------- sitemaps


def sitemap_locs(docs: DataFrame) -> DataFrame:
    """Every loc of every stored sitemap with its document, kind and 0-based position."""
    return sitemap_parse(docs)


def resolve_page_urls(locs: DataFrame) -> DataFrame:
    """Page URLs of the root documents, expanding one level of sitemap indexes; duplicates kept.

    A root is a document whose URL is no document's loc. When a root's first loc ends in ``.xml``
    all its locs name child documents, whose locs are the pages; otherwise its own locs are pages.
    """
    listed = locs.select(F.col("loc").alias("sitemap_url")).distinct()
    root_locs = locs.join(listed, "sitemap_url", "left_anti")
    index_roots = root_locs.where((F.col("pos") == 0) & F.col("loc").endswith(".xml")).select(
        "sitemap_url", F.lit(True).alias("_index")
    )
    flagged = root_locs.join(index_roots, "sitemap_url", "left")
    direct = flagged.where(F.col("_index").isNull()).select(F.col("loc").alias("url"))
    children = flagged.where(F.col("_index")).select(F.col("loc").alias("sitemap_url"))
    expanded = children.join(locs, "sitemap_url").select(F.col("loc").alias("url"))
    return direct.unionByName(expanded)


def sitemap_resolve(docs: DataFrame) -> DataFrame:
    """Product page URLs listed by the stored sitemaps (one row per listing)."""
    return resolve_page_urls(sitemap_parse(docs))


def sitemap_queue_diff(docs: DataFrame, queue: DataFrame) -> DataFrame:
    """Listed URLs missing from the queue (``new``) and queued URLs no longer listed (``unlisted``)."""
    listed = sitemap_resolve(docs).distinct().select("url", F.lit(True).alias("_listed"))
    queued = queue.select("url", "commodity_id", F.lit(True).alias("_queued"))
    both = listed.join(queued, "url", "full_outer")
    return both.where(F.col("_listed").isNull() | F.col("_queued").isNull()).select(
        "url",
        F.when(F.col("_queued").isNull(), F.lit("new")).otherwise(F.lit("unlisted")).alias("status"),
        F.when(F.col("_queued").isNotNull(), F.col("commodity_id")).cast("int").alias("commodity_id"),
    )


# ---------------------------------------------------------------- queue operations


def queue_insert_new(queue: DataFrame, urls: DataFrame, now: datetime) -> DataFrame:
    """Add unseen URLs as unprocessed rows created at ``now``; existing rows stay untouched."""
    queue = add_column_if_missing(queue, "commodity_id", "int").select(*schemas.QUEUE_COLUMNS)
    new = (
        urls.select("url").where(F.col("url").isNotNull()).distinct()
        .join(queue.select("url"), "url", "left_anti")
        .select(
            "url",
            F.lit(False).alias("processed"),
            F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at"),
            F.lit(None).cast("int").alias("commodity_id"),
        )
    )
    return queue.unionByName(new)


def queue_backfill_ids(queue: DataFrame) -> DataFrame:
    """Fill NULL ``commodity_id`` from the URL text; ids already set are kept."""
    queue = add_column_if_missing(queue, "commodity_id", "int")
    return queue.withColumn("commodity_id", F.coalesce(F.col("commodity_id"), url_product_id(F.col("url"))))


def queue_missing_ids(queue: DataFrame) -> DataFrame:
    """``missing_after_update``: rows that still have no product id."""
    return queue.agg(F.count_if(F.col("commodity_id").isNull()).alias("missing_after_update"))


def ready_rows(queue: DataFrame) -> DataFrame:
    """Unprocessed rows (``processed`` false, not NULL) that have a product id."""
    return queue.where((F.col("processed") == F.lit(False)) & F.col("commodity_id").isNotNull())


def queue_oldest_pending(queue: DataFrame, limit: int = PENDING_PREVIEW) -> DataFrame:
    """The ``limit`` oldest unprocessed URLs with their rank from 1."""
    pending = queue.where(F.col("processed") == F.lit(False)).select("url", "created_at")
    return top_k(pending, queue_order(), limit).select("rank", "url")


def queue_drain_schedule(queue: DataFrame, run_size: int = BATCH_SIZE) -> DataFrame:
    """Position of every ready row in queue order and the run (of ``run_size`` URLs) that takes it."""
    positioned = with_global_position(ready_rows(queue).select("url", "commodity_id", "created_at"), queue_order())
    return positioned.select(
        "url", "commodity_id", "position",
        (F.floor((F.col("position") - 1) / run_size) + 1).cast("int").alias("run"),
    )


def queue_ready_batch(queue: DataFrame, limit: int = BATCH_SIZE) -> DataFrame:
    """The next scraping batch: the first ``limit`` ready rows in queue order."""
    positioned = with_global_position(ready_rows(queue).select("url", "commodity_id", "created_at"), queue_order())
    return positioned.where(F.col("position") <= limit).select("url", "commodity_id")


def queue_mark_processed(queue: DataFrame, done_urls: DataFrame) -> DataFrame:
    """Set ``processed`` on queue rows whose URL is in ``done_urls.source_url``; others unchanged."""
    done = done_urls.select(F.col("source_url").alias("url")).where(F.col("url").isNotNull()).distinct()
    flagged = queue.join(done.withColumn("_done", F.lit(True)), "url", "left")
    return flagged.select(
        "url",
        F.when(F.col("_done"), F.lit(True)).otherwise(F.col("processed")).alias("processed"),
        "created_at",
        "commodity_id",
    )


def queue_status_report(queue: DataFrame) -> DataFrame:
    """One row of queue counts; processed + pending + unknown = total."""
    p = F.col("processed")
    return queue.agg(
        F.count(F.lit(1)).alias("total_urls"),
        F.count_if(p == F.lit(True)).alias("processed_urls"),
        F.count_if(p == F.lit(False)).alias("pending_urls"),
        F.count_if(p.isNull()).alias("unknown_urls"),
        F.count_if((p == F.lit(False)) & F.col("commodity_id").isNotNull()).alias("ready_urls"),
        F.count_if(F.col("commodity_id").isNull()).alias("missing_ids"),
    )


def url_id_conflicts(queue: DataFrame) -> DataFrame:
    """Products reachable through two or more queue URLs."""
    per_id = queue.where(F.col("commodity_id").isNotNull()).groupBy("commodity_id").agg(
        F.count(F.lit(1)).alias("url_count"),
        F.min("url").alias("first_url"),
        F.max("url").alias("last_url"),
        F.count_if(F.col("processed") == F.lit(True)).alias("processed_count"),
    )
    return per_id.where(F.col("url_count") >= 2)


def canonical_urls(queue: DataFrame) -> DataFrame:
    """One row per product instead of one per URL variant, with the number of ``variants`` merged.

    The URL is the product's smallest page address without query and fragment that names its id
    (``…-d<id>.htm``), or else its smallest URL. A product counts as processed once any variant was.
    Rows without a product id stay as they are. Merging is a plain aggregation with partial sums, so a
    product queued under very many variants sends one row per map task.
    """
    url = F.btrim("url", F.lit(" \t\r\n"))
    page = F.regexp_extract(url, "^[^?#]*", 0)
    short = F.when(first_capture(page, PRODUCT_URL_ID).try_cast("long") == F.col("commodity_id"), page)
    merged = queue.where(F.col("commodity_id").isNotNull()).groupBy("commodity_id").agg(
        F.coalesce(F.min(short), F.min(url)).alias("url"), F.bool_or("processed").alias("processed"),
        F.min("created_at").alias("created_at"), F.count(F.lit(1)).alias("variants"))
    others = queue.where(F.col("commodity_id").isNull()).withColumn("variants", F.lit(1).cast("long"))
    columns = ["url", "processed", "created_at", "commodity_id", "variants"]
    return merged.select(*columns).unionByName(others.select(*columns))


def discover_urls(docs: DataFrame, queue: DataFrame, now: datetime = DISCOVERY_RUN_AT) -> DataFrame:
    """Next queue snapshot: unseen page URLs added, then missing product ids filled from URLs."""
    return queue_backfill_ids(queue_insert_new(queue, sitemap_resolve(docs), now))


# ---------------------------------------------------------------- jobs


def write_queue_snapshot(spark: SparkSession, queue: DataFrame) -> DataFrame:
    """Write a queue snapshot to a fresh path and return it read back."""
    path = snapshot_path(spark, "url_queue")
    queue.select(*schemas.QUEUE_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.URL_QUEUE).parquet(path)


def report_missing_ids(queue: DataFrame) -> int:
    missing = queue_missing_ids(queue).first()["missing_after_update"]
    log.info("queue rows still without commodity_id: %d", missing)
    return missing


def sitemap_locs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sitemap_locs(tables.sitemap_docs(spark, data_dir))


def sitemap_resolve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sitemap_resolve(tables.sitemap_docs(spark, data_dir))


def sitemap_queue_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sitemap_queue_diff(tables.sitemap_docs(spark, data_dir), tables.url_queue(spark, data_dir))


def discover_urls_job(spark: SparkSession, data_dir: str, now: datetime = DISCOVERY_RUN_AT) -> DataFrame:
    """Write the next queue snapshot from the stored sitemaps and report URLs still without an id."""
    snapshot = write_queue_snapshot(
        spark, discover_urls(tables.sitemap_docs(spark, data_dir), tables.url_queue(spark, data_dir), now)
    )
    report_missing_ids(snapshot)
    return snapshot


def queue_backfill_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = write_queue_snapshot(spark, queue_backfill_ids(tables.url_queue(spark, data_dir)))
    report_missing_ids(snapshot)
    return snapshot


def queue_oldest_pending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_oldest_pending(tables.url_queue(spark, data_dir))


def queue_ready_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_ready_batch(tables.url_queue(spark, data_dir))


def queue_drain_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_drain_schedule(tables.url_queue(spark, data_dir))


def queue_mark_processed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    marked = queue_mark_processed(tables.url_queue(spark, data_dir), tables.captured_responses(spark, data_dir))
    return write_queue_snapshot(spark, marked)


def queue_status_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_status_report(tables.url_queue(spark, data_dir))


def url_id_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_id_conflicts(tables.url_queue(spark, data_dir))


def queue_url_canonical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover new URLs, then write the queue with one URL per product as a new snapshot."""
    path = snapshot_path(spark, "url_queue_canonical")
    canonical_urls(discover_urls_job(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_READY = "SELECT * FROM url_queue WHERE processed = false AND commodity_id IS NOT NULL"

QUEUE_OLDEST_PENDING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at ASC NULLS LAST, url) AS INTEGER) AS rank, url
FROM url_queue WHERE processed = false ORDER BY created_at ASC NULLS LAST, url LIMIT 50"""

QUEUE_READY_BATCH_SQL = f"""
SELECT url, commodity_id FROM ({_READY}) ORDER BY created_at ASC NULLS LAST, url LIMIT 20000"""

QUEUE_DRAIN_SCHEDULE_SQL = f"""WITH p AS (
  SELECT url, commodity_id, row_number() OVER (ORDER BY created_at ASC NULLS LAST, url) AS position FROM ({_READY}))
SELECT url, commodity_id, position, CAST((position - 1) // 20000 + 1 AS INTEGER) AS run FROM p"""

QUEUE_MARK_PROCESSED_SQL = """
SELECT url, CASE WHEN url IN (SELECT source_url FROM captured_responses WHERE source_url IS NOT NULL) THEN true
                 ELSE processed END AS processed, created_at, commodity_id
FROM url_queue"""

QUEUE_BACKFILL_IDS_SQL = f"""
SELECT url, processed, created_at, coalesce(commodity_id, {sqltext.url_id('url')}) AS commodity_id FROM url_queue"""

QUEUE_STATUS_REPORT_SQL = """
SELECT count(*) AS total_urls, count(*) FILTER (WHERE processed) AS processed_urls,
  count(*) FILTER (WHERE NOT processed) AS pending_urls, count(*) FILTER (WHERE processed IS NULL) AS unknown_urls,
  count(*) FILTER (WHERE NOT processed AND commodity_id IS NOT NULL) AS ready_urls,
  count(*) FILTER (WHERE commodity_id IS NULL) AS missing_ids
FROM url_queue"""

URL_ID_CONFLICTS_SQL = """
SELECT commodity_id, count(*) AS url_count, min(url) AS first_url, max(url) AS last_url,
  count(*) FILTER (WHERE processed) AS processed_count
FROM url_queue WHERE commodity_id IS NOT NULL GROUP BY commodity_id HAVING count(*) >= 2"""


def queue_missing_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """After filling ids from URLs, how many queue rows still have no product id."""
    return queue_missing_ids(queue_backfill_ids(tables.url_queue(spark, data_dir)))


QUEUE_MISSING_IDS_SQL = f"""
SELECT count(*) FILTER (WHERE coalesce(commodity_id, {sqltext.url_id('url')}) IS NULL) AS missing_after_update
FROM url_queue"""
