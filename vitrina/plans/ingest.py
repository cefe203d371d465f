"""Bronze ingest: request planning, response decoding and appending captured calls to bronze.

Nothing here calls the network. ``plan_next_batch`` lists the API requests a scraper run has to make;
``ingest_captured_batch`` stores what such a run captured. Bronze is a Parquet dataset partitioned by
``endpoint`` and ``batch_id``; a batch is written with dynamic partition overwrite, so replaying the
same batch replaces its rows instead of adding them again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.json import canonical_json, is_single_json, json_encode, json_path, strip_body
from vitrina.functions.text import PGRIK_TOKEN, UCIK_TOKEN, token_or_empty
from vitrina.operators.basic import bronze_valid
from vitrina.operators.dedup import earliest_by_key, latest_by_key
from vitrina.operators.ranking import with_global_position
from vitrina.plans import sqltext
from vitrina.plans.discovery import BATCH_SIZE, queue_mark_processed, queue_ready_batch, write_queue_snapshot
from vitrina.session import dataset_path, snapshot_path
from vitrina.sources import schemas, tables
from vitrina.sources.files import gathered, replace_partitions

# Batch id of the stored capture run.
CAPTURE_BATCH_ID = "20260328T010000Z"
BATCH_ID_FORMAT = "%Y%m%dT%H%M%SZ"
REVIEW_PAGE_SIZE = 100
BRONZE_PARTITIONS = ["endpoint", "batch_id"]


# ---------------------------------------------------------------- tokens and request plan


def page_tokens(pages: DataFrame) -> DataFrame:
    """Request tracking tokens of each stored home page; ``''`` when absent."""
    return pages.select(
        "session_id", "fetched_at",
        token_or_empty(F.col("html"), UCIK_TOKEN).alias("ucik"),
        token_or_empty(F.col("html"), PGRIK_TOKEN).alias("pgrik"),
    )


def latest_tokens(pages: DataFrame) -> DataFrame:
    """One row: tokens of the latest home page (ties to the greatest session id)."""
    html = F.max_by(F.col("html"), F.struct("fetched_at", "session_id")).alias("html")
    latest = pages.agg(html)
    return latest.select(
        token_or_empty(F.col("html"), UCIK_TOKEN).alias("ucik"),
        token_or_empty(F.col("html"), PGRIK_TOKEN).alias("pgrik"),
    )


def review_totals(bronze: DataFrame) -> DataFrame:
    """``(commodity_id, total)``: ``paging.size`` of each product's latest valid review page."""
    pages = bronze_valid(bronze, "reviews").select(
        "commodity_id",
        json_path(F.col("raw_response"), "$.paging.size").try_cast("bigint").alias("total"),
        "scraped_at", "id",
    )
    latest = latest_by_key(pages, ["commodity_id"], ["scraped_at", "id"], values=["total"])
    return latest.select("commodity_id", F.coalesce(F.col("total"), F.lit(0)).alias("total"))


def request_plan(batch: DataFrame, totals: DataFrame, tokens: DataFrame,
                 page_size: int = REVIEW_PAGE_SIZE) -> DataFrame:
    """Per queued ``(url, commodity_id)``: a statistics call, review pages, and a detail call.

    Review offsets run 0, ``page_size``, … below the known total; offset 0 is always requested.
    Tokens come from a one-row DataFrame and enter the plan as scalar subqueries.
    """
    ucik = tokens.select("ucik").scalar()
    pgrik = tokens.select("pgrik").scalar()
    base = batch.select("commodity_id", F.col("url").alias("source_url"))
    stats = base.select(
        "commodity_id", "source_url", F.lit("reviewStats").alias("endpoint"),
        json_encode(ucik=ucik, pgrik=pgrik).alias("request_params"),
    )
    total = F.coalesce(F.col("total"), F.lit(0))
    offsets = F.sequence(F.lit(0).cast("bigint"), F.greatest(total, F.lit(1)) - 1, F.lit(page_size).cast("bigint"))
    reviews = base.join(totals, "commodity_id", "left").select(
        "commodity_id", "source_url", F.lit("reviews").alias("endpoint"), F.explode(offsets).alias("offset")
    ).select(
        "commodity_id", "source_url", "endpoint",
        json_encode(limit=F.lit(page_size), offset=F.col("offset")).alias("request_params"),
    )
    detail = base.select("commodity_id", "source_url", F.lit("productDetail").alias("endpoint"),
                         json_encode().alias("request_params"))
    return stats.unionByName(reviews).unionByName(detail)


def plan_next_batch(queue: DataFrame, bronze: DataFrame, pages: DataFrame, limit: int = BATCH_SIZE) -> DataFrame:
    """API requests of the next scraping run."""
    return request_plan(queue_ready_batch(queue, limit), review_totals(bronze), latest_tokens(pages))


# ---------------------------------------------------------------- decoding and bronze rows


def decode_outcome() -> tuple[Column, Column, Column]:
    """``(outcome, status, payload)`` of a capture row with columns ``body`` and ``http_status``."""
    stripped = strip_body(F.col("body"))
    empty = F.col("body").isNull() | (stripped == "") | (stripped == "null")
    outcome = F.when(empty, F.lit("empty")).when(is_single_json(stripped), F.lit("json")).otherwise(F.lit("invalid"))
    status = F.when(outcome != "invalid", F.col("http_status"))
    payload = F.when(outcome == "json", stripped)
    return outcome, status, payload


def response_decode(captures: DataFrame) -> DataFrame:
    """Classify each capture as ``json``, ``empty`` or ``invalid`` with decoded status and payload."""
    outcome, status, payload = decode_outcome()
    decoded = captures.select(
        "commodity_id", "source_url", "endpoint", "request_params", "captured_at",
        outcome.alias("outcome"), status.cast("int").alias("status"), payload.alias("payload"),
    )
    drop = (F.col("endpoint") == "reviews") & F.col("outcome").isin("empty", "invalid")
    return decoded.withColumn("keep", ~drop)


def capture_id(batch_id: str) -> Column:
    """64-bit id of a stored capture: a hash of the batch and every captured column."""
    return F.xxhash64(F.lit(batch_id), *[F.col(c) for c in schemas.CAPTURE_COLUMNS])


def numbered_captures(captures: DataFrame, batch_id: str) -> DataFrame:
    """Distinct captures with a unique ``id``, the same in every replay of the batch.

    Each batch owns the 2**31 numbers that begin at its start in seconds, so ids of batches can't collide, and
    later batches have greater ids. Within a batch, captures are numbered in a total order; those of one product,
    endpoint and time by their body.
    """
    start = datetime.strptime(batch_id, BATCH_ID_FORMAT).replace(tzinfo=timezone.utc)
    order = ["commodity_id", "endpoint", "captured_at", "body", "source_url", "request_params", "http_status"]
    unique = captures.select(*schemas.CAPTURE_COLUMNS).dropDuplicates(schemas.CAPTURE_COLUMNS)
    placed = with_global_position(unique, [F.col(c) for c in order], "id")
    return placed.withColumn("id", F.lit(int(start.timestamp()) << 31) + F.col("id"))


def captures_to_bronze(captures: DataFrame, batch_id: str, deduplicate: bool = True) -> DataFrame:
    """Bronze rows of a capture run: identical captures once, unusable review pages dropped.

    ``deduplicate=False`` is for inputs already free of repeats (such as a deduplicated stream). Captures
    without an ``id`` get a hash of their content, since a stream can't be numbered as a whole.
    """
    own_id = F.col("id") if "id" in captures.columns else capture_id(batch_id)
    unique = captures.select(*schemas.CAPTURE_COLUMNS, *[c for c in captures.columns if c == "id"])
    if deduplicate:
        unique = unique.dropDuplicates(schemas.CAPTURE_COLUMNS)
    outcome, status, payload = decode_outcome()
    drop = (F.col("endpoint") == "reviews") & (outcome != "json")
    return unique.where(~drop).select(
        own_id.alias("id"),
        "commodity_id", "source_url", "endpoint", "request_params",
        status.cast("int").alias("http_status"),
        payload.alias("raw_response"),
        F.col("captured_at").alias("scraped_at"),
        F.lit(batch_id).alias("batch_id"),
    )


def read_bronze_dataset(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.BRONZE).parquet(path).select(*schemas.BRONZE_COLUMNS)


def bronze_append(rows: DataFrame, path: str) -> None:
    """Store bronze rows partitioned by endpoint and batch, replacing those partitions on replay."""
    replace_partitions(rows.select(*schemas.BRONZE_COLUMNS), path, BRONZE_PARTITIONS)


# ---------------------------------------------------------------- bronze summaries


def batch_summary(bronze: DataFrame) -> DataFrame:
    """Per batch: statistics responses, review pages, detail responses and distinct products."""
    ep = F.col("endpoint")
    return bronze.groupBy("batch_id").agg(
        F.count_if(ep == "reviewStats").alias("stat_responses"),
        F.count_if(ep == "reviews").alias("review_pages"),
        F.count_if(ep == "productDetail").alias("detail_responses"),
        F.countDistinct("commodity_id").alias("products"),
    )


def bronze_dedup_replays(bronze: DataFrame) -> DataFrame:
    """Drop rows a batch re-run stored again; the first stored copy of each call survives.

    A call is ``(batch_id, source_url, endpoint, request_params)`` with the parameters compared as
    parsed JSON.
    """
    keyed = bronze.withColumn("_params", canonical_json(F.col("request_params")))
    kept = earliest_by_key(keyed, ["batch_id", "source_url", "endpoint", "_params"], ["scraped_at", "id"],
                           values=[c for c in schemas.BRONZE_COLUMNS if c not in ("batch_id", "source_url", "endpoint")])
    return kept.select(*schemas.BRONZE_COLUMNS)


# ---------------------------------------------------------------- jobs


def page_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_tokens(tables.home_pages(spark, data_dir))


def plan_next_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_next_batch(tables.url_queue(spark, data_dir), tables.bronze(spark, data_dir),
                           tables.home_pages(spark, data_dir))


def response_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the captured responses; invalid bodies are also written to a quarantine dataset."""
    captures = tables.captured_responses(spark, data_dir)
    invalid_rows = captures.where(decode_outcome()[0] == "invalid")
    invalid_rows.write.mode("errorifexists").parquet(snapshot_path(spark, "capture_quarantine"))
    return response_decode(captures)


def ingest_captured_batch_job(spark: SparkSession, data_dir: str, batch_id: str = CAPTURE_BATCH_ID) -> DataFrame:
    """Store the capture run in bronze, then write the queue snapshot with its URLs processed."""
    captures = tables.captured_responses(spark, data_dir)
    path = dataset_path(spark, "bronze_raw_responses")
    bronze_append(captures_to_bronze(numbered_captures(captures, batch_id), batch_id, deduplicate=False), path)
    write_queue_snapshot(spark, queue_mark_processed(tables.url_queue(spark, data_dir), captures))
    return read_bronze_dataset(spark, path).where(F.col("batch_id") == batch_id)


def batch_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_summary(tables.bronze(spark, data_dir))


def bronze_dedup_replays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned bronze as a new dataset partitioned by endpoint and batch; return it."""
    path = snapshot_path(spark, "bronze_deduplicated")
    cleaned = bronze_dedup_replays(tables.bronze(spark, data_dir))
    gathered(cleaned, BRONZE_PARTITIONS).write.mode("errorifexists").partitionBy(*BRONZE_PARTITIONS).parquet(path)
    return read_bronze_dataset(spark, path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PAGE_TOKENS_SQL = """
SELECT session_id, fetched_at,
  coalesce(regexp_extract(html, 'ucik=(u_[a-z0-9_]+)', 1), '') AS ucik,
  coalesce(regexp_extract(html, 'pgrik=(p_[a-z0-9_]+)', 1), '') AS pgrik
FROM home_pages"""

BATCH_SUMMARY_SQL = """
SELECT batch_id, count(*) FILTER (WHERE endpoint = 'reviewStats') AS stat_responses,
  count(*) FILTER (WHERE endpoint = 'reviews') AS review_pages,
  count(*) FILTER (WHERE endpoint = 'productDetail') AS detail_responses,
  count(DISTINCT commodity_id) AS products
FROM bronze_raw_responses GROUP BY batch_id"""

_STRIPPED = "trim(body, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"

RESPONSE_DECODE_SQL = f"""WITH c AS (
  SELECT *, {_STRIPPED} AS s FROM captured_responses),
o AS (SELECT *, CASE WHEN body IS NULL OR s = '' OR s = 'null' THEN 'empty'
                     WHEN json_valid(s) THEN 'json' ELSE 'invalid' END AS outcome FROM c)
SELECT commodity_id, source_url, endpoint, request_params, captured_at, outcome,
  CASE WHEN outcome <> 'invalid' THEN http_status END AS status,
  CASE WHEN outcome = 'json' THEN s END AS payload,
  NOT (endpoint = 'reviews' AND outcome IN ('empty', 'invalid')) AS keep
FROM o"""

_CANONICAL_PARAMS = (
    "coalesce((SELECT string_agg(k || '=' || coalesce(request_params::JSON->>k, 'null'), ',' ORDER BY k) "
    "FROM unnest(json_keys(request_params::JSON)) AS t(k)), '')"
)

BRONZE_DEDUP_REPLAYS_SQL = f"""
SELECT id, commodity_id, source_url, endpoint, request_params, http_status, raw_response, scraped_at, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, source_url, endpoint, {_CANONICAL_PARAMS}
                                   ORDER BY scraped_at, id) AS rn FROM bronze_raw_responses)
WHERE rn = 1"""

PLAN_NEXT_BATCH_SQL = f"""WITH ready AS (
  SELECT url, commodity_id FROM url_queue WHERE processed = false AND commodity_id IS NOT NULL
  ORDER BY created_at ASC NULLS LAST, url LIMIT 20000),
tok AS (SELECT coalesce(regexp_extract(html, 'ucik=(u_[a-z0-9_]+)', 1), '') AS ucik,
               coalesce(regexp_extract(html, 'pgrik=(p_[a-z0-9_]+)', 1), '') AS pgrik
        FROM home_pages ORDER BY fetched_at DESC, session_id DESC LIMIT 1),
tokens AS (SELECT coalesce((SELECT ucik FROM tok), '') AS ucik, coalesce((SELECT pgrik FROM tok), '') AS pgrik),
latest AS (SELECT commodity_id, raw_response FROM (
  SELECT *, row_number() OVER (PARTITION BY commodity_id ORDER BY scraped_at DESC, id DESC) AS rn
  FROM bronze_raw_responses WHERE endpoint = 'reviews' AND http_status = 200 AND raw_response IS NOT NULL) WHERE rn = 1),
totals AS (SELECT commodity_id, coalesce({sqltext.as_bigint("raw_response::JSON->>'$.paging.size'")}, 0) AS total FROM latest)
SELECT r.commodity_id, r.url AS source_url, 'reviewStats' AS endpoint,
  '{{"ucik":' || to_json(t.ucik) || ',"pgrik":' || to_json(t.pgrik) || '}}' AS request_params
FROM ready r, tokens t
UNION ALL
SELECT r.commodity_id, r.url, 'reviews', '{{"limit":100,"offset":' || o.off || '}}'
FROM ready r LEFT JOIN totals USING (commodity_id),
LATERAL (SELECT unnest(range(0, greatest(coalesce(totals.total, 0), 1), 100)) AS off) o
UNION ALL
SELECT r.commodity_id, r.url, 'productDetail', '{{}}' FROM ready r"""
