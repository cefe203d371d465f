"""Repair plans and lost pages: what they promise about the tables they are built from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrina.plans import coverage, discovery, gold
from vitrina.sources import tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pages_are_lost_unless_their_product_is_in_gold(spark, request, folder):
    data = request.getfixturevalue(folder)
    bronze = tables.bronze(spark, data)
    found = {r["url"]: r for r in coverage.lost_pages_job(spark, data).collect()}
    pages = discovery.discover_urls(tables.sitemap_docs(spark, data), tables.url_queue(spark, data)).collect()
    assert {u: r["commodity_id"] for u, r in found.items()} == {r["url"]: r["commodity_id"] for r in pages}
    in_gold = {r[0] for r in gold.gold_price_features_latest(bronze).select("product_id").collect()}
    fetched = {r[0] for r in bronze.select("commodity_id").collect()}
    listed = {r[0] for r in discovery.sitemap_resolve_job(spark, data).select("url").collect()}
    queued = {r[0] for r in tables.url_queue(spark, data).select("url").collect()}
    for url, row in found.items():
        assert (row["lost_at"] is None) == (row["commodity_id"] in in_gold)
        assert (row["lost_at"] == "no_product_id") == (row["commodity_id"] is None)
        assert (row["lost_at"] == "not_fetched") == (row["commodity_id"] is not None and row["commodity_id"] not in fetched)
        assert (row["listed"], row["queued"]) == (url in listed, url in queued)
    assert len({r["lost_at"] for r in found.values()}) > 2


def test_a_repair_plan_carried_out_leaves_no_calls(spark, sf001):
    bronze, queue, pages = tables.bronze(spark, sf001), tables.url_queue(spark, sf001), tables.home_pages(spark, sf001)
    plan = coverage.missing_calls_plan(bronze, queue, pages).persist()
    assert plan.count() > 0
    # Made-up answers to all planned calls, older than everything stored, so that review totals stay the same.
    link = F.concat(F.lit("/commodities/"), "commodity_id", F.lit("/x"))
    answer = F.to_json(F.struct(F.struct(F.col("commodity_id").alias("id")).alias("data"), F.struct(link.alias("href")).alias("self"),
                                F.array().cast("array<string>").alias("value")))
    answers = plan.select(
        (-F.monotonically_increasing_id() - 1).alias("id"), "commodity_id", "source_url", "endpoint", "request_params",
        F.lit(200).alias("http_status"), answer.alias("raw_response"), F.lit("1990-01-01").cast(bronze.schema["scraped_at"].dataType).alias("scraped_at"),
        F.lit("repair").alias("batch_id"))
    assert coverage.missing_calls_plan(bronze.unionByName(answers), queue, pages).isEmpty()
