"""Readers of the stored input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers declare the schema so a scan
never depends on inference, and return lazy DataFrames: filters and column selections made later
reach the Parquet scan (pushed filters, pruned columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.sources import schemas

_DECLARED = {
    "url_queue": schemas.URL_QUEUE,
    "bronze_raw_responses": schemas.BRONZE,
    "captured_responses": schemas.CAPTURED_RESPONSES,
    "sitemap_docs": schemas.SITEMAP_DOCS,
    "home_pages": schemas.HOME_PAGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (other tables as stored)."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_raw_responses")


def url_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "url_queue")


def captured_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "captured_responses")


def sitemap_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sitemap_docs")


def home_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "home_pages")
