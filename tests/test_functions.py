"""Column helpers on small hand-made rows, including the dirty forms the shop's data takes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitrina.functions import (
    batch_stamp,
    batch_start,
    breadcrumb_levels,
    discount_pct,
    href_product_id,
    is_json_object,
    is_single_json,
    join_list,
    normalize_whitespace,
    rating_bucket,
    strip_body,
    url_product_id,
)
from vitrina.operators.basic import typed


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_url_product_id(spark):
    urls = ["a-d12.htm?dq=34", "a?dq=34", "a-d12", "a-d99999999999.htm", "a-D12.HTM", None]
    got = [r[0] for r in one_col(spark, urls).select(url_product_id("v")).collect()]
    assert got == [12, 34, None, None, None, None]


def test_href_product_id_needs_slash(spark):
    hrefs = ["https://x/commodities/5/reviews", "https://x/commodities/5", "https://x/commodities/x/"]
    got = [r[0] for r in one_col(spark, hrefs).select(href_product_id("v")).collect()]
    assert got == [5, None, None]


def test_normalize_whitespace_keeps_no_break_space(spark):
    texts = ["  a\n\tb ", None, "x y", "\r\n", "a\x0bb\x0cc"]
    got = [r[0] for r in one_col(spark, texts).select(normalize_whitespace("v")).collect()]
    assert got == ["a b", None, "x y", "", "a b c"]


def test_join_list(spark):
    df = spark.createDataFrame([(["a", None, "b"],), ([],), (None,)], "v array<string>")
    assert [r[0] for r in df.select(join_list("v")).collect()] == ["a; b", "", ""]


def test_breadcrumb_levels(spark):
    crumbs = [[], [{"category": {"name": "S"}}], [{"category": {"name": n}} for n in "abcd"], None]
    df = spark.createDataFrame([(c,) for c in crumbs], "v array<struct<category: struct<name: string>>>")
    got = [tuple(r) for r in df.select(*breadcrumb_levels("v")).collect()]
    assert got == [(None, None, None), ("S", None, None), ("a", "b", "c"), (None, None, None)]


def test_discount_pct(spark):
    df = spark.createDataFrame([(200.0, 150.0), (100.0, 120.0), (0.0, 5.0), (None, 5.0)], "o double, p double")
    assert [r[0] for r in df.select(discount_pct("o", "p")).collect()] == [25.0, -20.0, None, None]


def test_rating_bucket_is_right_closed(spark):
    got = [r[0] for r in one_col(spark, [0.0, 2.0, 4.5, 5.0, 5.1, None, 0.1], "v double").select(rating_bucket("v")).collect()]
    assert got == [None, "(0, 2]", "(4, 4.5]", "(4.5, 5]", None, None, "(0, 2]"]


def test_batch_stamp_and_start_round_trip(spark):
    ts = dt.datetime(2026, 3, 9, 14, 30, 22, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    stamp = df.select(batch_stamp("t")).first()[0]
    assert stamp == "20260309T143022Z"
    back = one_col(spark, [stamp, "20261399T000000Z", "junk", None]).select(batch_start("v").alias("s"))
    got = [r[0] for r in back.collect()]
    assert got[0].replace(tzinfo=None) == dt.datetime(2026, 3, 9, 14, 30, 22) and got[1:] == [None, None, None]


def test_try_cast_rules(spark):
    got = one_col(spark, ["12", '"12"', "4.5", "x", "1299.00", "true", None]).select(
        typed(F.col("v"), "int").alias("i"), typed(F.col("v"), "decimal(18,4)").alias("d"),
        typed(F.col("v"), "boolean").alias("b"),
    ).collect()
    assert [r.i for r in got] == [12, None, None, None, None, None, None]
    assert float(got[4].d) == 1299.0 and got[5].b is True


def test_strict_single_json(spark):
    bodies = ['{"a":1}', ' {"a":1} ', '{"a":1}\n<!-- cache -->', '{"a":1} {"b":2}', '{"a":', "<html>",
              "null", "[1,2]", '"s"', "12", '{"a":1}]', "1,2", "", None, '{"a":1,"a":2}']
    df = one_col(spark, bodies).select(is_single_json(strip_body("v")).alias("one"), is_json_object("v").alias("obj"))
    got = [(r.one, r.obj) for r in df.collect()]
    assert [g[0] for g in got] == [True, True, False, False, False, False, True, True, True, True, False, False,
                                   False, False, True]
    assert [g[1] for g in got] == [True, True, False, False, False, False, False, False, False, False, False, False,
                                   False, False, True]
