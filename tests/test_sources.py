"""Sources and sinks: JSON and CSV round trips, table creation with defaults, projections."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from vitrina.operators import array_unnest, require_present, struct_flatten, typed_project
from vitrina.plans import gold, silver
from vitrina.sources import csv_export, csv_scan, json_scan, schemas, table_ensure, tables
from vitrina.sources.files import add_column_if_missing, path_overwrite


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_json_lines_round_trip_feeds_the_same_payloads(spark, sf001):
    path = scratch() + "/details"
    payloads = silver.bronze_valid(tables.bronze(spark, sf001), "productDetail").select("raw_response")
    payloads.write.text(path)
    parsed = json_scan(spark, path, schemas.PRODUCT_DETAIL)
    direct = payloads.select(F.from_json("raw_response", schemas.PRODUCT_DETAIL).alias("p")).select("p.*")
    assert sorted(map(str, parsed.collect())) == sorted(map(str, direct.collect()))


def test_gold_csv_round_trip_is_exact(spark, sf001):
    g = gold.gold_price_features_job(spark, sf001)
    path = scratch() + "/gold_csv"
    csv_export(g, path)
    back = csv_scan(spark, path, schemas.GOLD)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, g.collect()), key=str)


def test_table_ensure_defaults_and_idempotence(spark):
    path = scratch() + "/queue_table"
    t = table_ensure(spark, "queue_defaults_check", "url STRING, processed BOOLEAN", path, {"processed": "false"})
    spark.sql("INSERT INTO queue_defaults_check (url) VALUES ('u1')")
    again = table_ensure(spark, "queue_defaults_check", "url STRING, processed BOOLEAN", path, {"processed": "false"})
    assert [tuple(r) for r in again.collect()] == [("u1", False)] and t.columns == ["url", "processed"]


def test_projection_helpers(spark):
    df = spark.createDataFrame(
        [({"a": "12", "b": "x"}, [1, 2]), ({"a": "4.5", "b": None}, []), (None, None)],
        "s struct<a: string, b: string>, arr array<int>",
    )
    flat = struct_flatten(df, "s")
    assert flat.columns == ["arr", "a", "b"]
    typed = typed_project(flat, [("a", "int", "a_int"), ("b", None, "b")])
    assert [tuple(r) for r in typed.collect()] == [(12, "x"), (None, None), (None, None)]
    assert require_present(flat, ["arr", "a"]).count() == 1
    assert sorted(r.item for r in array_unnest(df, "arr", [], "item").collect()) == [1, 2]
    assert add_column_if_missing(add_column_if_missing(df, "extra", "int"), "extra", "int").columns == ["s", "arr", "extra"]


def test_path_overwrite_replaces(spark):
    path = scratch() + "/t"
    path_overwrite(spark.range(5), path)
    path_overwrite(spark.range(2), path)
    assert spark.read.parquet(path).count() == 2


def test_partitioned_writes_make_few_files(spark, tmp_path):
    path = str(tmp_path / "parts")
    rows = spark.range(0, 800, 1, 8).withColumn("part", F.col("id") % 2)
    path_overwrite(rows, path, partition_by=["part"])
    assert len(list((tmp_path / "parts").rglob("*.parquet"))) == 2
    assert spark.read.parquet(path).count() == 800
