"""Structured Streaming jobs over captured API responses.

Captures are read as a file stream with the declared schema. All three jobs keep their progress in a
checkpoint folder, so a stopped job resumes where it stopped:

* ``start_capture_ingest`` appends decoded captures to bronze through the file sink, which commits
  each micro-batch exactly once (its log lists the files of committed batches only).
* ``start_capture_window_counts`` keeps ten-minute window counts per endpoint. There is no watermark,
  so a capture counts however late it arrives; the window state is one row per window and endpoint.
* ``start_product_upsert`` merges each micro-batch into the current-products table; see
  ``vitrina.plans.upsert`` for why the merge is order-insensitive.

Repeated captures (identical in every column) count once across micro-batches and restarts: the
stream is deduplicated on a SHA-256 digest of the whole row, so the deduplication state holds one
short key per capture instead of whole bodies. With RocksDB as state store provider
(``spark.sql.streaming.stateStore.providerClass``) that state lives on local disk of the executors
and is checkpointed with the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.functions.json import JSON_WHITESPACE
from vitrina.plans import upsert
from vitrina.plans.ingest import BRONZE_PARTITIONS, CAPTURE_BATCH_ID, captures_to_bronze, read_bronze_dataset
from vitrina.session import snapshot_path
from vitrina.sources import schemas, tables

CAPTURE_TABLE = "captured_responses"


def read_capture_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the capture files of ``folder`` that match ``file_glob``."""
    reader = spark.readStream.schema(schemas.CAPTURED_RESPONSES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_stored_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored capture table of ``data_dir``, be it one file or a folder of files.

    A stream takes a plain path for a folder, so the name is given as a pattern that only it matches.
    """
    folder, name = tables.table_path(data_dir, CAPTURE_TABLE).rsplit("/", 1)
    return spark.readStream.schema(schemas.CAPTURED_RESPONSES).parquet(f"{folder}/{{{name}}}")


def capture_digest() -> Column:
    """SHA-256 of every captured column; equal digests mean identical captures.

    Times enter as microseconds, because JSON text would cut them to milliseconds.
    """
    columns = {c: F.col(c) for c in schemas.CAPTURE_COLUMNS} | {"captured_at": F.unix_micros("captured_at")}
    return F.sha2(F.to_json(F.struct(*[column.alias(name) for name, column in columns.items()])), 256)


def distinct_captures(stream: DataFrame) -> DataFrame:
    """Drop repeated captures across micro-batches and restarts, however far apart they arrive.

    Every digest is remembered, so the state grows with the number of captures.
    """
    return stream.withColumn("_digest", capture_digest()).dropDuplicates(["_digest"]).drop("_digest")


def start_capture_ingest(stream: DataFrame, bronze_path: str, checkpoint: str,
                         batch_id: str = CAPTURE_BATCH_ID, available_now: bool = True) -> StreamingQuery:
    """Append decoded, deduplicated captures to bronze, partitioned by endpoint and batch."""
    rows = captures_to_bronze(distinct_captures(stream), batch_id, deduplicate=False)
    writer = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy(*BRONZE_PARTITIONS).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(bronze_path)


def capture_window_counts(stream: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Calls, failures and empty bodies per endpoint and tumbling window of capture time."""
    status = F.col("http_status")
    blank = F.col("body").isNull() | (F.btrim(F.col("body"), F.lit(JSON_WHITESPACE)) == "")
    counted = distinct_captures(stream).groupBy(F.window("captured_at", width), "endpoint").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(status.isNull() | (status != 200)).alias("failures"),
        F.count_if(blank).alias("empty_bodies"),
    )
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "endpoint", "captures", "failures", "empty_bodies",
    )


def start_capture_window_counts(stream: DataFrame, output: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Maintain the window counts at ``output``; each micro-batch rewrites the (small) result table."""

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (capture_window_counts(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_product_upsert(stream: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch of detail captures into the current-products table at ``target``.

    Micro-batch ``n`` is epoch ``n + 1`` of the table, whose epoch 0 must exist (``seed_current_products``).
    It writes only the parts its products belong to; a replayed micro-batch writes the same versions again.
    """

    def merge(batch: DataFrame, epoch: int) -> None:
        upsert.merge_epoch(batch.sparkSession, target, upsert.capture_detail_candidates(batch), epoch + 1)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def seed_current_products(bronze: DataFrame, target: str) -> None:
    """Epoch 0 of the current-products table, from bronze."""
    upsert.write_epoch(upsert.newest_per_product(upsert.bronze_detail_candidates(bronze)), target, 0)


# ---------------------------------------------------------------- jobs


def ingest_capture_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the capture table into a fresh bronze dataset and return the final rows."""
    run = snapshot_path(spark, "capture_stream_ingest")
    query = start_capture_ingest(read_stored_captures(spark, data_dir), f"{run}/bronze", f"{run}/checkpoint")
    query.awaitTermination()
    return read_bronze_dataset(spark, f"{run}/bronze")


def capture_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = snapshot_path(spark, "capture_window_counts")
    query = start_capture_window_counts(read_stored_captures(spark, data_dir), f"{run}/counts", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/counts")


def stream_product_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = snapshot_path(spark, "stream_product_upsert")
    target = f"{run}/current_products"
    seed_current_products(tables.bronze(spark, data_dir), target)
    query = start_product_upsert(read_stored_captures(spark, data_dir), target, f"{run}/checkpoint")
    query.awaitTermination()
    return upsert.current_view(upsert.read_epoch(spark, target))
