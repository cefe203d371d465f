"""Raw payloads as JSON-lines files, and the enriched tables built from such files alone.

Files carry neither time nor id, so "latest" has no meaning for them. Where the enriched tables keep the
latest payload, here the greatest line by code point survives, whatever the order and number of files. For that
each distinct line gets its place among all lines, which then takes the part of the missing id: the
reviews of a page need only carry a number, not the page's text.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.ranking import with_global_position
from vitrina.plans.silver import (
    PRODUCTS_ENRICHED_SQL,
    layer_row_counts,
    products_enriched,
    review_stats_enriched,
    reviews_enriched,
    write_enriched,
)
from vitrina.session import snapshot_path
from vitrina.sources import tables
from vitrina.sources.files import gathered

log = logging.getLogger(__name__)

TABLES = {"products": products_enriched, "review_stats": review_stats_enriched, "reviews": reviews_enriched}


def export_payloads(bronze: DataFrame, path: str) -> None:
    """Write every stored payload as one line of text, with a folder ``endpoint=…`` for each endpoint.

    Line breaks inside a payload become spaces. No other column is exported.
    """
    lines = bronze.where(F.col("raw_response").isNotNull()).select(
        "endpoint", F.translate("raw_response", "\r\n", "  ").alias("value"))
    gathered(lines, ["endpoint"]).write.partitionBy("endpoint").text(path)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The distinct lines of exported files, in the form of bronze rows whose ``id`` follows the text."""
    lines = spark.read.schema("value string, endpoint string").text(path).distinct()
    placed = with_global_position(lines, [F.col("endpoint"), F.col("value")], "id")
    return placed.select("endpoint", F.col("value").alias("raw_response"), F.lit(None).cast("timestamp").alias("scraped_at"), "id")


def enriched_from_files(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Write the three enriched tables from the files at ``path``, replacing earlier versions; return them by name."""
    payloads = read_payloads(spark, path)
    return {name: write_enriched(spark, build(payloads), f"{name}_from_files") for name, build in TABLES.items()}


def enriched_from_json_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payloads, build the enriched tables from the files, report their sizes; return the products."""
    path = snapshot_path(spark, "payload_files")
    export_payloads(tables.bronze(spark, data_dir), path)
    written = enriched_from_files(spark, path)
    for row in layer_row_counts(written).collect():
        log.info("table %s from files: %d rows", row["table_name"], row["row_count"])
    return written["products"]


# ---------------------------------------------------------------- reference SQL (DuckDB)

ENRICHED_FROM_JSON_FILES_SQL = PRODUCTS_ENRICHED_SQL.replace(
    "ORDER BY scraped_at DESC, id DESC", "ORDER BY translate(raw_response, chr(13) || chr(10), '  ') DESC")
