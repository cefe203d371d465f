"""Batch and streaming ingest, replays, restarts and the current-products upsert."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from vitrina.plans import ingest, upsert
from vitrina.sources import schemas, tables
from vitrina.streaming import captures as stream

T0 = dt.datetime(2026, 3, 28, 1, 0, tzinfo=dt.timezone.utc)


def made_up_captures(spark):
    """Captures made up for the test: valid, padded, blank, junk-suffixed and repeated bodies."""
    rows = [
        (1, "u1", "productDetail", "{}", 200, '{"data":{"id":1,"gaPrice":10}}', T0),
        (1, "u1", "productDetail", "{}", 200, '{"data":{"id":1,"gaPrice":10}}', T0),
        (1, "u1", "reviews", '{"limit":100,"offset":0}', 200, "  \r\n", T0),
        (1, "u1", "reviewStats", "{}", 200, '{"x":1}\n<!-- cache -->', T0),
        (2, "u2", "reviews", '{"limit":100,"offset":0}', 200, ' {"value":[]} ', T0),
        (2, "u2", "productDetail", "{}", None, None, T0),
    ]
    return spark.createDataFrame(rows, schemas.CAPTURED_RESPONSES)


def test_captures_to_bronze_rules(spark):
    rows = {(r.commodity_id, r.endpoint): r for r in ingest.captures_to_bronze(made_up_captures(spark), "B").collect()}
    assert len(rows) == 4
    assert rows[(1, "productDetail")].raw_response == '{"data":{"id":1,"gaPrice":10}}'
    assert rows[(1, "reviewStats")].http_status is None and rows[(1, "reviewStats")].raw_response is None
    assert rows[(2, "reviews")].raw_response == '{"value":[]}'
    assert rows[(2, "productDetail")].http_status is None
    assert (1, "reviews") not in rows


def test_replaying_a_batch_replaces_it(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bronze"
    batch = ingest.captures_to_bronze(made_up_captures(spark), "B")
    ingest.bronze_append(batch, path)
    ingest.bronze_append(ingest.captures_to_bronze(made_up_captures(spark), "OTHER"), path)
    ingest.bronze_append(batch, path)
    stored = ingest.read_bronze_dataset(spark, path)
    assert stored.where(F.col("batch_id") == "B").count() == 4 and stored.count() == 8


def _split_captures(spark, data_dir, folder):
    caps = tables.captured_responses(spark, data_dir)
    parts = caps.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts):
        part.write.parquet(f"{folder}/part{i}")
    return caps


def test_stream_ingest_survives_restart(spark, sf001):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    caps = _split_captures(spark, sf001, f"{run}/all")
    src = f"{run}/src"
    spark.read.parquet(f"{run}/all/part0").write.parquet(f"{src}/a")
    first = stream.start_capture_ingest(
        stream.read_capture_stream(spark, f"{src}/*", "*.parquet", max_files_per_trigger=1), f"{run}/bronze", f"{run}/ck")
    first.awaitTermination()
    for name in ("part1", "part2", "part0"):
        spark.read.parquet(f"{run}/all/{name}").write.parquet(f"{src}/{name}")
    second = stream.start_capture_ingest(
        stream.read_capture_stream(spark, f"{src}/*", "*.parquet", max_files_per_trigger=1), f"{run}/bronze", f"{run}/ck")
    second.awaitTermination()
    got = ingest.read_bronze_dataset(spark, f"{run}/bronze")
    want = ingest.captures_to_bronze(caps, ingest.CAPTURE_BATCH_ID)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_stream_window_counts_match_batch(spark, sf001):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_captures(spark, sf001, f"{run}/src")
    query = stream.start_capture_window_counts(
        stream.read_capture_stream(spark, f"{run}/src/*", "*.parquet", max_files_per_trigger=1),
        f"{run}/counts", f"{run}/ck")
    query.awaitTermination()
    got = spark.read.parquet(f"{run}/counts")
    caps = tables.captured_responses(spark, sf001).dropDuplicates()
    want = caps.groupBy(F.window("captured_at", "10 minutes"), "endpoint").agg(F.count(F.lit(1)).alias("captures"))
    assert sorted((r.window_start, r.endpoint, r.captures) for r in got.collect()) == sorted(
        (r.window.start, r.endpoint, r.captures) for r in want.collect())


def test_stored_captures_are_streamed_from_a_file_or_a_folder(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables.captured_responses(spark, sf001).repartition(3).write.parquet(f"{folder}/captured_responses.parquet")
    tables.bronze(spark, sf001).write.parquet(f"{folder}/bronze_raw_responses.parquet")
    for job in (stream.capture_window_counts_job, stream.stream_product_upsert_job):
        want = sorted(map(tuple, job(spark, sf001).collect()), key=str)
        assert want and sorted(map(tuple, job(spark, folder).collect()), key=str) == want
    assert stream.ingest_capture_stream_job(spark, folder).count() == stream.ingest_capture_stream_job(spark, sf001).count() > 0


def test_stream_upsert_equals_batch_merge(spark, sf001):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_captures(spark, sf001, f"{run}/src")
    target = f"{run}/target"
    stream.seed_current_products(tables.bronze(spark, sf001), target)
    query = stream.start_product_upsert(
        stream.read_capture_stream(spark, f"{run}/src/*", "*.parquet", max_files_per_trigger=1), target, f"{run}/ck")
    query.awaitTermination()
    got = upsert.current_view(upsert.read_epoch(spark, target))
    want = upsert.current_view(upsert.products_upsert_batch(tables.bronze(spark, sf001), tables.captured_responses(spark, sf001)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_late_older_capture_never_wins(spark):
    newer = spark.createDataFrame([(1, "u", "productDetail", "{}", 200, '{"data":{"id":5,"name":"new"}}', T0)],
                                  schemas.CAPTURED_RESPONSES)
    older = spark.createDataFrame([(1, "u", "productDetail", "{}", 200, '{"data":{"id":5,"name":"old"}}',
                                    T0 - dt.timedelta(hours=3))], schemas.CAPTURED_RESPONSES)
    empty = upsert.newest_per_product(upsert.capture_detail_candidates(newer.limit(0)))
    a = upsert.merge_updates(upsert.merge_updates(empty, upsert.capture_detail_candidates(newer)),
                             upsert.capture_detail_candidates(older))
    b = upsert.merge_updates(upsert.merge_updates(empty, upsert.capture_detail_candidates(older)),
                             upsert.capture_detail_candidates(newer))
    assert [r.name for r in a.collect()] == ["new"] == [r.name for r in b.collect()]


def test_captures_microseconds_apart_both_count(spark):
    times = [T0, T0 + dt.timedelta(microseconds=300), T0]
    rows = spark.createDataFrame([(1, "u", "reviews", "{}", 200, "{}", t) for t in times], schemas.CAPTURED_RESPONSES)
    assert rows.select(stream.capture_digest()).distinct().count() == 2


def _brute_force_current(bronze_rows, capture_rows):
    """Newest candidate per product in plain Python (json.loads as the parser)."""
    import json

    def as_int(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, int):
            return v if -2**31 <= v < 2**31 else None
        if isinstance(v, str) and v.strip().lstrip("+-").isdigit():
            n = int(v.strip())
            return n if -2**31 <= n < 2**31 else None
        return None

    best = {}
    for r in bronze_rows:
        if r.endpoint != "productDetail" or r.raw_response is None:
            continue
        data = (json.loads(r.raw_response) or {}).get("data")
        pid = as_int(data.get("id")) if isinstance(data, dict) else None
        if pid is not None:
            key = (r.scraped_at, 0, r.id, "")
            if pid not in best or key > best[pid][0]:
                best[pid] = (key, data.get("name"), "bronze", r.scraped_at)
    for c in capture_rows:
        if c.endpoint != "productDetail" or c.body is None:
            continue
        text = c.body.strip(" \t\n\r\x0b\x0c")
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not text.startswith("{"):
            continue
        data = doc.get("data")
        pid = as_int(data.get("id")) if isinstance(data, dict) else None
        if pid is not None:
            key = (c.captured_at, 1, -1, c.body)
            if pid not in best or key > best[pid][0]:
                best[pid] = (key, data.get("name"), "capture", c.captured_at)
    return {pid: (v[1], v[2], v[3]) for pid, v in best.items()}


def test_batch_upsert_matches_brute_force(spark, sf001, odd):
    for data_dir in (sf001, odd):
        bronze, caps = tables.bronze(spark, data_dir), tables.captured_responses(spark, data_dir)
        got = {r.product_id: (r.name, r.source, r.updated_at)
               for r in upsert.current_view(upsert.products_upsert_batch(bronze, caps)).collect()}
        assert got == _brute_force_current(bronze.collect(), caps.collect())


def test_a_merge_writes_only_the_parts_it_touches(spark, sf001, tmp_path):
    path, caps = str(tmp_path / "current"), tables.captured_responses(spark, sf001)
    upsert.write_epoch(upsert.newest_per_product(upsert.bronze_detail_candidates(tables.bronze(spark, sf001))), path, 0)
    before = upsert.read_epoch(spark, path).count()
    one = upsert.newest_per_product(upsert.capture_detail_candidates(caps)).orderBy("product_id").limit(1)
    for _ in range(2):  # the second time replaces what the first one wrote
        upsert.merge_epoch(spark, path, one, 1)
        assert len(list((tmp_path / "current" / "epoch=1").glob("part=*"))) == 1
    row, merged = one.first(), upsert.read_epoch(spark, path)
    assert merged.where(F.col("product_id") == row["product_id"]).first() == row
    assert merged.count() == merged.select("product_id").distinct().count() and merged.count() - before in (0, 1)
    assert upsert.read_epoch(spark, path, 0).count() == before
    upsert.merge_epoch(spark, path, one.limit(0), 2)
    assert not (tmp_path / "current" / "epoch=2").exists()
