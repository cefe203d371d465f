"""Inputs made up for the tests that are unusual but valid, or slightly broken."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from vitrina.functions.json import is_single_json
from vitrina.plans import monitoring, silver
from vitrina.plans.discovery import queue_insert_new
from vitrina.sources import schemas
from vitrina.sources.sitemap import sitemap_parse


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), ('{"a":1,"a":2}', True), ("[1, 2]", True), ('"x"', True), ("7", True), ("null", True),
    ("{'a':1}", False), ('{"a":"x\ty"}', False), ('{"a":1},"x":2', False), ('{"a":1} x', False), ("", False), (None, False),
])
def test_strict_json(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_single_json("t")).first()[0] is valid


def test_a_bad_element_leaves_other_reviews_of_its_page(spark):
    page = '{"value":[{"name":"A","rating":5},7,{"name":"B","rating":4}]}'
    found = silver.silver_review(bronze_rows(spark, "reviews", page)).collect()
    assert sorted((r["author"] or "", r["rating"] or 0.0) for r in found) == [("", 0.0), ("A", 5.0), ("B", 4.0)]


def bronze_rows(spark, endpoint: str, payload: str):
    columns = spark.createDataFrame([], schemas.BRONZE).schema.fields
    row = {"id": 1, "commodity_id": 3, "endpoint": endpoint, "http_status": 200, "raw_response": payload}
    return spark.range(1).select(*[F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in columns])


def test_a_bad_breadcrumb_entry_leaves_the_others(spark):
    payload = '{"data":{"id":3,"gaPrice":5,"breadcrumb":[{"category":{"name":"A"}},7,{"category":{"name":"C"}}]}}'
    bronze = bronze_rows(spark, "productDetail", payload)
    for table in (silver.silver_product(bronze), silver.products_enriched(bronze)):
        row = table.first()
        assert (row["breadcrumb_section"], row["breadcrumb_category"], row["breadcrumb_subcategory"]) == ("A", None, "C")


@pytest.mark.parametrize("groups, specs", [
    ('[{"params":[{"name":"a","values":[{"desc":"1"}]},7,{"name":"b","values":[{"desc":"2"}]}]}]', {"a": "1", "b": "2"}),
    ('["x",{"params":[{"name":"a","values":[{"desc":"1"},"y"]}]},{"params":null}]', {"a": "1"}),
    ('[{"params":[{"name":"a","values":["y",{"desc":"1"}]},{"name":"b","values":"z"}]}]', None),
])
def test_a_bad_parameter_leaves_the_others(spark, groups, specs):
    bronze = bronze_rows(spark, "productDetail", f'{{"data":{{"id":3,"parameterGroups":{groups}}}}}')
    assert silver.products_enriched(bronze).first()["specs"] == specs
    assert {r["param_name"]: r["param_value"] for r in silver.spec_rows(bronze).collect()} == (specs or {})


def test_a_bad_star_count_leaves_the_others(spark):
    payload = '{"self":{"href":"/commodities/3/reviewStats"},"ratings":[{"value":5,"count":2},7,{"value":1,"count":4}]}'
    row = silver.review_stats_enriched(bronze_rows(spark, "reviewStats", payload)).first()
    assert (row["stars_1"], row["stars_3"], row["stars_5"]) == (4, None, 2)


def test_long_sitemaps_are_read_in_linear_time(spark):
    entries = "".join(f"<url><loc>http://s/?a={n}&b={n}</loc></url>" for n in range(50_000))
    xml = f"<urlset>{entries}<url><loc><![CDATA[http://s/?x&y]]></loc></url></urlset>"
    docs = spark.createDataFrame([("u", dt.datetime(2026, 1, 1), xml)], schemas.SITEMAP_DOCS)
    started = time.monotonic()
    found = sitemap_parse(docs).agg(F.count("loc"), F.max("loc")).first()
    assert tuple(found) == (50_001, "http://s/?x&y")
    assert time.monotonic() - started < 60


@pytest.mark.parametrize("xml, locs", [
    ("<urlset><url><loc><![CDATA[http://s/?a=1&b=2]]></loc></url><url><loc>http://s/?c&d</loc></url></urlset>",
     ["http://s/?a=1&b=2", "http://s/?c&d"]),
    ('<s:urlset xmlns:s="http://n"><s:url><s:loc>http://s/1</s:loc></s:url></s:urlset>', ["http://s/1"]),
    ("<?xml version='1.0'?><!-- <rss> --><urlset><url><loc>http://s/1</loc></url></urlset>", ["http://s/1"]),
    ("<urlset><url><loc>http://s/1</loc><loc>http://s/2</loc></url></urlset>", ["http://s/1", "http://s/2"]),
])
def test_sitemap_locs(spark, xml, locs):
    docs = spark.createDataFrame([("u", dt.datetime(2026, 1, 1), xml)], schemas.SITEMAP_DOCS)
    assert [r["loc"] for r in sitemap_parse(docs).orderBy("pos").collect()] == locs


def test_queue_times_do_not_depend_on_the_session_time_zone(spark):
    queue = spark.createDataFrame([], schemas.URL_QUEUE)
    urls = spark.createDataFrame([("http://s/1",)], "url string")
    usual = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
    try:
        added = queue_insert_new(queue, urls, dt.datetime(2026, 3, 30)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)
    assert added["created_at"] == dt.datetime(2026, 3, 30)


@pytest.mark.parametrize("endpoint, payload, reason", [
    ("productDetail", '{"data":{"id":3}}', None),
    ("productDetail", '{"data":{}}', "id_mismatch"),
    ("productDetail", '{"data":"{\\"id\\":3}"}', "no_data"),
    ("productDetail", '{"data":[{"id":3}]}', "no_data"),
    ("productDetail", '{"other":1}', "no_data"),
    ("reviews", '{"self":{"href":"/commodities/3/reviews"},"value":[]}', None),
    ("reviews", '{"self":{"href":"/commodities/3/reviews"},"value":[7,{"rating":5}]}', None),
    ("reviews", '{"self":{"href":"/commodities/3/reviews"},"value":"[1]"}', "no_reviews_array"),
])
def test_text_that_looks_like_json_is_no_payload(spark, endpoint, payload, reason):
    row = spark.createDataFrame([(3, endpoint, 200, payload)], "commodity_id int, endpoint string, http_status int, raw_response string")
    assert row.select(monitoring.quarantine_reason()).first()[0] == reason
