"""Carry a finished scraping run through all layers of a store: bronze, queue, silver and gold.

A store is a database of named tables. Each step can be repeated: bronze replaces the run's own partitions,
the queue and the derived tables are written to a new folder before their name points there. So a run that
stopped anywhere is simply started again with the same start time. One run at a time may write to a store.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from vitrina.plans.discovery import queue_mark_processed
from vitrina.plans.gold import gold_price_features_by_batch
from vitrina.plans.ingest import BATCH_ID_FORMAT, BRONZE_PARTITIONS, captures_to_bronze, numbered_captures
from vitrina.plans.silver import silver_product, silver_review, silver_review_stats
from vitrina.session import dataset_path, snapshot_path
from vitrina.sources import schemas, tables
from vitrina.sources.files import gathered, table_ensure, table_replace

#: Start of the stored capture run.
CAPTURE_RUN_START = datetime(2026, 3, 28, 1, tzinfo=timezone.utc)
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
QUEUE_DEFAULTS = {"processed": "false", "created_at": "current_timestamp()"}
BRONZE_DEFAULTS = {"request_params": "'{}'", "scraped_at": "current_timestamp()"}
SILVER = {"silver_product": silver_product, "silver_review_stats": silver_review_stats, "silver_review": silver_review}


def run_id(started: datetime) -> str:
    """The batch id of a run: its start in UTC; a time without a zone counts as UTC."""
    aware = started if started.tzinfo else started.replace(tzinfo=timezone.utc)
    return f"{aware.astimezone(timezone.utc):{BATCH_ID_FORMAT}}"


class Store:
    """The named tables of one shop, in database ``name``."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        if not re.fullmatch(r"\w+", name):
            raise ValueError(f"{name!r} is no database name")
        self.spark, self.name = spark, name
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{dataset_path(spark, f'stores/{name}')}'")
        self.queue, self.bronze = f"{name}.url_queue", f"{name}.bronze_raw_responses"
        table_ensure(spark, self.queue, schemas.URL_QUEUE, self._folder("url_queue"), QUEUE_DEFAULTS)
        table_ensure(spark, self.bronze, schemas.BRONZE, self._folder("bronze"), BRONZE_DEFAULTS, BRONZE_PARTITIONS)

    def _folder(self, table: str) -> str:
        return dataset_path(self.spark, f"stores/{self.name}/{table}")

    def add_missing(self, bronze: DataFrame, queue: DataFrame) -> None:
        """Take over the batches and the queue of an earlier log, as far as the store has none of them."""
        held = self.spark.table(self.bronze).select(*BRONZE_PARTITIONS).distinct().checkpoint(eager=True)
        same = [bronze[c].eqNullSafe(held[c]) for c in BRONZE_PARTITIONS]
        self.put_batches(bronze.join(held, same, "left_anti"))
        if self.spark.table(self.queue).isEmpty():
            self.put_queue(queue)

    def put_batches(self, rows: DataFrame) -> None:
        """Store bronze rows; those of the same endpoint and batch are replaced."""
        rows = gathered(rows.select(*self.spark.table(self.bronze).columns), BRONZE_PARTITIONS)
        usual = self.spark.conf.get(OVERWRITE_MODE)
        self.spark.conf.set(OVERWRITE_MODE, "dynamic")  # writes to a table by name take no option for it
        try:
            rows.write.insertInto(self.bronze, overwrite=True)
        finally:
            self.spark.conf.set(OVERWRITE_MODE, usual)

    def put_queue(self, queue: DataFrame) -> None:
        """Write the next state of the queue, then let the table name point to it."""
        path = snapshot_path(self.spark, f"stores/{self.name}/url_queue")
        queue.select(*schemas.QUEUE_COLUMNS).write.parquet(path)
        self.spark.sql(f"ALTER TABLE {self.queue} SET LOCATION '{path}'")

    def rebuild(self, table: str, rows: DataFrame) -> DataFrame:
        return table_replace(rows, f"{self.name}.{table}", snapshot_path(self.spark, f"stores/{self.name}/{table}"))


def carry_to_gold(store: Store, captures: DataFrame, started: datetime) -> DataFrame:
    """Store the captures as the batch of a run, mark their URLs, rebuild silver and gold; return gold.

    Gold has one row per product, with the batch of its newest detail response.
    """
    batch_id, spark = run_id(started), store.spark
    store.put_batches(captures_to_bronze(numbered_captures(captures, batch_id), batch_id, deduplicate=False))
    store.put_queue(queue_mark_processed(spark.table(store.queue), captures))
    bronze = spark.table(store.bronze)
    for name, build in SILVER.items():
        store.rebuild(name, build(bronze))
    return store.rebuild("gold_price_features_latest", gold_price_features_by_batch(bronze))


def capture_run_to_gold_job(spark: SparkSession, data_dir: str, started: datetime = CAPTURE_RUN_START) -> DataFrame:
    """Carry the captured run of ``data_dir`` to gold, in a store of its own for each data folder."""
    store = Store(spark, f"shop_{sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}")
    store.add_missing(tables.bronze(spark, data_dir), tables.url_queue(spark, data_dir))
    return carry_to_gold(store, tables.captured_responses(spark, data_dir), started)
