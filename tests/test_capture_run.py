"""A scraping run carried to gold: repeated, interrupted and followed by another run."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from vitrina.plans import capture_run, ingest
from vitrina.plans.gold import gold_price_features_by_batch
from vitrina.sources import tables

STARTED = capture_run.CAPTURE_RUN_START


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def store(spark, request, odd):
    name = f"store_{abs(hash(request.node.name)) % 10**9}"
    made = capture_run.Store(spark, name)
    made.add_missing(tables.bronze(spark, odd), tables.url_queue(spark, odd))
    yield made
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_run_id_is_the_start_in_utc():
    prague = timezone(timedelta(hours=1))
    assert capture_run.run_id(datetime(2026, 3, 28, 2, tzinfo=prague)) == capture_run.run_id(datetime(2026, 3, 28, 1)) == "20260328T010000Z"


def test_same_start_changes_nothing_and_another_start_keeps_the_rows(spark, odd, store):
    captures = tables.captured_responses(spark, odd)
    first = rows(capture_run.carry_to_gold(store, captures, STARTED))
    bronze, queue = rows(spark.table(store.bronze)), rows(spark.table(store.queue))
    old, new = tables.bronze(spark, odd), ingest.captures_to_bronze(captures, "20260328T010000Z")
    assert sum(bronze.values()) == old.count() + new.count()
    assert first == rows(gold_price_features_by_batch(spark.table(store.bronze)))
    assert any(r[-1] == "20260328T010000Z" for r in first)
    left = spark.table(store.queue).join(captures.select(F.col("source_url").alias("url")), "url", "left_semi")
    assert left.where("processed IS NOT TRUE").count() == 0

    assert rows(capture_run.carry_to_gold(store, captures, STARTED)) == first
    assert (rows(spark.table(store.bronze)), rows(spark.table(store.queue))) == (bronze, queue)

    capture_run.carry_to_gold(store, captures, STARTED + timedelta(days=1))
    assert not bronze - rows(spark.table(store.bronze))
    ids = spark.table(store.bronze).where("batch_id > '20260328'")
    assert ids.select("id").distinct().count() == ids.count() == 2 * new.count()


def test_a_stopped_run_can_be_started_again(spark, odd, store, monkeypatch):
    captures = tables.captured_responses(spark, odd)

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("put_queue", "rebuild"):
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(capture_run.Store, step, stop)
            capture_run.carry_to_gold(store, captures, STARTED)
    again = rows(capture_run.carry_to_gold(store, captures, STARTED))
    expected = tables.bronze(spark, odd).unionByName(
        ingest.captures_to_bronze(ingest.numbered_captures(captures, "20260328T010000Z"), "20260328T010000Z", deduplicate=False))
    assert again == rows(gold_price_features_by_batch(expected))


def test_column_defaults(spark, store):
    spark.sql(f"INSERT INTO {store.queue} (url) VALUES ('http://made.up/1')")
    row = spark.table(store.queue).where("url = 'http://made.up/1'").first()
    assert row["processed"] is False and row["created_at"] is not None and row["commodity_id"] is None
    spark.sql(f"INSERT INTO {store.bronze} (id, commodity_id, source_url, endpoint, batch_id) VALUES (-1, 1, 'u', 'reviews', 'made up')")
    row = spark.table(store.bronze).where("id = -1").first()
    assert row["request_params"] == "{}" and row["scraped_at"] is not None
