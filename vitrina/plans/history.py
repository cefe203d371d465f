"""Dated versions of each product, for looking up what it was at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.json import parse_payload
from vitrina.operators.basic import bronze_valid, typed
from vitrina.operators.runs import value_runs
from vitrina.plans.silver import PRODUCT_FIELDS, flat_product_sql, valid_rows_sql
from vitrina.sources import tables

TRACKED = ("name", "price", "original_price", "warranty", "in_stock")


def product_versions(bronze: DataFrame) -> DataFrame:
    """One row per version: a longest run of successful detail responses with equal `TRACKED` columns.

    A version holds from ``valid_from`` until ``valid_to``, the start of the next one; the current version has
    no end. Values that come back after a change make a new version. Responses without product data count for nothing.
    """
    fields = [f for f in PRODUCT_FIELDS if f[2] in TRACKED]
    wanted = T.StructType([T.StructField("data", T.StructType([T.StructField(f, T.StringType()) for f, _, _ in fields]))])
    parsed = bronze_valid(bronze, "productDetail").select(
        "commodity_id", "scraped_at", "id", parse_payload("raw_response", wanted).getField("data").alias("data"))
    columns = [(typed(F.col("data")[f], kind) if kind else F.col("data")[f]).alias(name) for f, kind, name in fields]
    observed = parsed.where(F.col("data").isNotNull()).select("commodity_id", "scraped_at", "id", *columns)
    runs = value_runs(observed, "commodity_id", "scraped_at", "id", TRACKED)
    return runs.select(
        "commodity_id", F.col("run").cast("long").alias("version"), *TRACKED, F.col("first_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"), F.col("next_time").isNull().alias("is_current"), F.col("rows").alias("observations"))


def versions_at(versions: DataFrame, moment: str) -> DataFrame:
    """The version of each product that held at ``moment`` (a timestamp text in the session's time zone)."""
    at = F.lit(moment).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def product_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_versions(tables.bronze(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TRACKED = ", ".join(TRACKED)
_WITH_DATA = f"SELECT * FROM ({valid_rows_sql('productDetail')}) WHERE json_type(raw_response::JSON->'$.data') = 'OBJECT'"

PRODUCT_VERSIONS_SQL = f"""
WITH o AS (SELECT b.scraped_at, b.id, s.* FROM ({_WITH_DATA}) b,
  LATERAL ({flat_product_sql("SELECT b.commodity_id AS commodity_id, b.raw_response AS raw_response")}) s),
k AS (SELECT *, product_id AS commodity_id FROM o),
c AS (SELECT *, row({_TRACKED}) AS v, lag(row({_TRACKED})) OVER w AS p, row_number() OVER w AS n FROM k
  WINDOW w AS (PARTITION BY commodity_id ORDER BY scraped_at, id)),
r AS (SELECT *, sum(CASE WHEN n > 1 AND v IS NOT DISTINCT FROM p THEN 0 ELSE 1 END)
  OVER (PARTITION BY commodity_id ORDER BY scraped_at, id) AS version FROM c),
g AS (SELECT commodity_id, version, any_value(v) AS v, min(scraped_at) AS valid_from, count(*) AS observations FROM r GROUP BY ALL)
SELECT commodity_id, version, {", ".join(f"v[{k + 1}] AS {c}" for k, c in enumerate(TRACKED))}, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, observations
FROM g WINDOW w AS (PARTITION BY commodity_id ORDER BY version)"""
