"""Physical plans: pushdown, pruning, shuffles and Python evaluation where they are expected."""

from __future__ import annotations

import tempfile

from vitrina.plans import catalog, gold, ingest, monitoring, profile, reviews, silver
from vitrina.sources import tables


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flat_silver_is_a_projection_with_pushed_filters(spark, sf001):
    b = tables.bronze(spark, sf001)
    for job, endpoint in [(silver.silver_product, "productDetail"), (silver.silver_review_stats, "reviewStats"),
                          (silver.silver_review, "reviews")]:
        plan = plan_of(job(b))
        assert "Exchange" not in plan
        assert f"EqualTo(endpoint,{endpoint})" in plan and "EqualTo(http_status,200)" in plan
        assert "request_params" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_partitioned_bronze_is_partition_pruned(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bronze"
    tables.bronze(spark, sf001).write.partitionBy(*ingest.BRONZE_PARTITIONS).parquet(path)
    plan = plan_of(silver.silver_product(ingest.read_bronze_dataset(spark, path)))
    assert "PartitionFilters: [isnotnull(endpoint" in plan and "(endpoint" in plan.split("PartitionFilters:")[1]


def test_keep_latest_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_of(silver.products_enriched(tables.bronze(spark, sf001)))
    lines = plan.split("\n")
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(product_id" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange + 1:])
    assert any("WindowGroupLimit" in line and "Final" in line for line in lines[:exchange])


def test_no_python_evaluation_outside_term_counting(spark, sf001):
    b = tables.bronze(spark, sf001)
    g = gold.gold_price_features_job(spark, sf001)
    for df in [silver.reviews_enriched(b), profile.price_by_section(g), catalog.price_change_events(b),
               monitoring.bronze_quarantine(b), reviews.review_activity_monthly(silver.reviews_enriched(b), silver.products_enriched(b))]:
        plan = plan_of(df)
        assert "EvalPython" not in plan
    assert "ArrowEvalPython" in plan_of(reviews.pros_cons_terms(silver.reviews_enriched(b)))


def test_exact_quantiles_use_no_single_partition_sort_of_values(spark, sf001):
    plan = plan_of(profile.price_describe(gold.gold_price_features_job(spark, sf001)))
    for line in plan.split("\n"):
        if "Window [" in line and "_cum_in" in line:
            assert "_sub" in line
