"""The command-line runner finds every job and runs one by name."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from vitrina.__main__ import jobs, main
from vitrina.session import dataset_path


def test_registry_lists_the_jobs():
    names = jobs()
    for name in ["silver_product", "gold_price_features", "price_by_section", "discover_urls",
                 "ingest_capture_stream", "shared_review_product_groups", "price_model"]:
        assert name in names


def test_runs_a_job_and_writes_its_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/status"
    assert main(["queue_status_report", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_each_run_stores_its_own_batch(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = ["ingest_captured_batch", sf0001, "--output"]
    main([*job, f"{out}/a", "--batch-id", "20260401T000000Z"])
    main([*job, f"{out}/b"])
    first, second = (spark.read.parquet(f"{out}/{name}") for name in "ab")
    batches = {r.batch_id for r in first.union(second).select("batch_id").distinct().collect()}
    assert len(batches) == 2 and "20260401T000000Z" in batches
    assert first.count() == second.count() > 0
    stored = spark.read.parquet(dataset_path(spark, "bronze_raw_responses")).where(F.col("batch_id").isin(*batches))
    assert stored.count() == 2 * first.count()
