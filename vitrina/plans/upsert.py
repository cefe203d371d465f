"""Current-products table: one row per product from its newest detail response.

Candidates are bronze detail rows with a payload (time ``scraped_at``) and captured detail responses
whose stripped body is one JSON object (time ``captured_at``); the product id is ``data.id``. The
newest candidate wins; on equal time a capture beats a bronze row, bronze ties go to the greatest id
and capture ties to the greatest body. The winning order key is stored with each target row (hidden
``_order`` column), so merging is a commutative ``max_by``: merging the same updates again, or in
another order or split, gives the same table, and an older response arriving late never replaces a
newer row.

The target is a Parquet dataset split into `PARTS` by a hash of the product id. Each merge belongs to an
``epoch`` and writes new versions of the parts that its updates touch, and of no others. The table at an
epoch consists of each part's newest version up to there, so a merge never overwrites what it reads, and a
repeated merge replaces its own versions only.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.json import is_json_object, json_path, parse_payload, strip_body
from vitrina.functions.scalar import breadcrumb_level, discount_pct
from vitrina.operators.basic import bronze_with_payload, typed
from vitrina.operators.dedup import latest_by_key
from vitrina.plans.silver import breadcrumb
from vitrina.session import snapshot_path
from vitrina.sources import schemas, tables
from vitrina.sources.files import replace_partitions

CURRENT_COLUMNS = [
    "product_id", "name", "price", "original_price", "discount_pct", "is_in_stock", "breadcrumb_section",
    "source", "updated_at",
]
TARGET_COLUMNS = [*CURRENT_COLUMNS, "_order"]
#: Parts of a target; all merges into one must use the same number.
PARTS = 32
VERSION = ["epoch", "part"]


def _candidate_rows(rows: DataFrame, text: str, time: str, is_capture: bool, tie_id, tie_body) -> DataFrame:
    data = parse_payload(F.col(text), schemas.PRODUCT_DETAIL).getField("data")
    price = typed(data.getField("gaPrice"), "double")
    original = typed(data.getField("cpriceNoCurrency"), "double")
    order = F.struct(
        F.col(time).alias("time"), F.lit(is_capture).alias("is_capture"),
        tie_id.cast("bigint").alias("bronze_id"), tie_body.cast("string").alias("body"),
    )
    return rows.select(
        typed(data.getField("id"), "int").alias("product_id"),
        data.getField("name").alias("name"),
        price.alias("price"),
        original.alias("original_price"),
        discount_pct(original, price).alias("discount_pct"),
        typed(data.getField("is_in_stock"), "boolean").alias("is_in_stock"),
        breadcrumb_level(breadcrumb(data, F.col(text)), 0).alias("breadcrumb_section"),
        F.lit("capture" if is_capture else "bronze").alias("source"),
        F.col(time).alias("updated_at"),
        order.alias("_order"),
    ).where(F.col("product_id").isNotNull())


def bronze_detail_candidates(bronze: DataFrame) -> DataFrame:
    """The newest bronze detail row of each product, as a candidate.

    Older bronze rows of a product can never win a merge, so they are dropped before the payload is
    parsed: the id comes from a path lookup, the latest raw row per product is kept, and only that
    row is parsed in full.
    """
    rows = bronze_with_payload(bronze, "productDetail").select(
        typed(json_path(F.col("raw_response"), "$.data.id"), "int").alias("_pid"), "raw_response", "scraped_at", "id"
    ).where(F.col("_pid").isNotNull())
    latest = latest_by_key(rows, ["_pid"], ["scraped_at", "id"], values=["raw_response", "scraped_at", "id"])
    return _candidate_rows(latest, "raw_response", "scraped_at", False, F.col("id"), F.lit(None))


def capture_detail_candidates(captures: DataFrame) -> DataFrame:
    rows = captures.where((F.col("endpoint") == "productDetail") & is_json_object(F.col("body")))
    rows = rows.withColumn("_payload", strip_body(F.col("body")))
    return _candidate_rows(rows, "_payload", "captured_at", True, F.lit(None), F.col("body"))


def newest_per_product(candidates: DataFrame) -> DataFrame:
    """One row per product: the candidate with the greatest hidden order key."""
    return latest_by_key(candidates, ["product_id"], ["_order"], values=TARGET_COLUMNS[1:]).select(*TARGET_COLUMNS)


def merge_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target`` (both with the hidden order key)."""
    return newest_per_product(target.select(*TARGET_COLUMNS).unionByName(updates.select(*TARGET_COLUMNS)))


def current_view(target: DataFrame) -> DataFrame:
    return target.select(*CURRENT_COLUMNS)


def with_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", F.pmod(F.xxhash64("product_id"), F.lit(PARTS)).cast("int"))


def write_epoch(target: DataFrame, path: str, epoch: int) -> None:
    """Write the parts that ``target`` has rows of as their versions of ``epoch``."""
    rows = with_part(target.select(*TARGET_COLUMNS)).withColumn("epoch", F.lit(epoch))
    replace_partitions(rows, path, VERSION)


def read_epoch(spark: SparkSession, path: str, epoch: int | None = None, parts: Collection[int] | None = None) -> DataFrame:
    """The target at ``epoch``, or its latest state; only the given parts, if any are named.

    Which versions count is known from at most `PARTS` rows, so that the scan reads their folders alone.
    """
    versions = spark.read.parquet(path)
    wanted = F.lit(True) if epoch is None else F.col("epoch") <= epoch
    newest = versions.where(wanted).groupBy("part").agg(F.max("epoch").alias("epoch")).collect()
    chosen = [(F.col("part") == v["part"]) & (F.col("epoch") == v["epoch"]) for v in newest if parts is None or v["part"] in parts]
    return versions.where(reduce(or_, chosen, F.lit(False))).select(*TARGET_COLUMNS)


def merge_epoch(spark: SparkSession, path: str, updates: DataFrame, epoch: int) -> None:
    """Merge ``updates`` into the target as it was before ``epoch``, and write the touched parts."""
    newest = newest_per_product(updates).checkpoint(eager=True)
    touched = {r["part"] for r in with_part(newest).select("part").distinct().collect()}  # at most `PARTS`
    if touched:
        write_epoch(merge_updates(read_epoch(spark, path, epoch - 1, touched), newest), path, epoch)


def products_upsert_batch(bronze: DataFrame, captures: DataFrame) -> DataFrame:
    """The current-products table from bronze with the newest captured details merged in."""
    return merge_updates(newest_per_product(bronze_detail_candidates(bronze)), capture_detail_candidates(captures))


def products_upsert_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target from bronze (epoch 0), merge the captures (epoch 1), return the table."""
    path = snapshot_path(spark, "current_products")
    write_epoch(newest_per_product(bronze_detail_candidates(tables.bronze(spark, data_dir))), path, 0)
    merge_epoch(spark, path, capture_detail_candidates(tables.captured_responses(spark, data_dir)), 1)
    return current_view(read_epoch(spark, path, 1))
