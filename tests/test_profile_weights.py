"""Profiles of the gold table without its pairs, on made-up responses; and results that outlive rebuilds."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from compare import _norm
from vitrina.operators import stats
from vitrina.plans import gold, profile, silver
from vitrina.sources import schemas


@pytest.fixture(scope="module")
def bronze(spark):
    """Product 1: three details, two statistics; 2: no statistics; 3: statistics without a detail; 4: one of each."""
    details = [(1, 100, 4.5, 3), (1, 120, None, 5), (1, 90, 2.0, None), (2, 50, 3.0, 9), (4, 700, 5.0, 1)]
    ratings = [(1, 4.0, 10), (1, 4.4, None), (3, 1.0, 2), (4, 2.5, 7)]
    bodies = [(p, "productDetail", {"data": {
        "id": p, "name": f"p{p}", "gaPrice": price, "rating": rating, "sales": sales, "eshop": "a" if p < 3 else None,
        "warranty": f"{p} years", "breadcrumb": [{"category": {"id": 1, "name": f"Section {p % 2}"}}]}}) for p, price, rating, sales in details]
    bodies += [(p, "reviewStats", {"self": {"href": f"/commodities/{p}/reviewStats"}, "ratingAverage": avg, "reviewCount": n})
               for p, avg, n in ratings]
    at = dt.datetime(2026, 1, 2)
    rows = [(k, p, "u", endpoint, "{}", 200, json.dumps(body), at, "b") for k, (p, endpoint, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "id long, commodity_id int, source_url string, endpoint string, request_params string, "
                                       "http_status int, raw_response string, scraped_at timestamp, batch_id string")


def rows(df):
    return sorted((tuple(_norm(v, 6) for v in r) for r in df.collect()), key=str)


def test_profiles_equal_those_of_the_paired_table(spark, bronze):
    pairs = gold.gold_price_features(silver.silver_product(bronze), silver.silver_review_stats(bronze))
    assert pairs.count() == 3 * 2 + 1 + 1
    sides = profile.gold_rows(bronze)
    assert rows(profile.gold_column_profile(sides)) == rows(stats.table_profile(pairs))
    assert rows(profile.gold_null_summary(sides)) == rows(stats.null_summary(pairs))
    assert rows(profile.gold_correlations(sides)) == rows(profile.feature_correlations(pairs))
    for f in [profile.price_describe, profile.price_by_section, profile.price_by_eshop, profile.price_box_by_rating,
              profile.price_histogram, profile.log_price_histogram, profile.top_warranties, profile.approx_price_quantiles_by_section]:
        assert rows(f(sides.products, weight=profile.ROWS)) == rows(f(pairs)), f.__name__


def test_report_lists_every_profile(bronze):
    report = profile.gold_profile_report(profile.gold_rows(bronze)).collect()
    values = {(r.report, r.item, r.metric): r.value for r in report}
    assert values["price_describe", "", "count"] == 8
    assert values["table_profile", "review_count | int", "non_null"] == 4
    assert values["null_summary", "review_count", "nulls"] == 4
    assert values["top_warranties", "1 | 1 years", "count"] == 6
    assert len({r.report for r in report}) == 10


def test_profiles_of_no_rows(bronze):
    none = profile.gold_rows(bronze.where("false"))
    assert {r.row_count for r in profile.gold_column_profile(none).collect()} == {0}
    assert {r.corr for r in profile.gold_correlations(none).collect()} == {None}
    assert profile.price_by_section(none.products, weight=profile.ROWS).count() == 0


def test_earlier_results_stay_readable(spark, sf0001, odd):
    first = silver.silver_product_job(spark, sf0001)
    enriched = silver.products_enriched_job(spark, sf0001)
    before = first.count(), enriched.count()
    gold.gold_price_features_job(spark, odd)
    silver.products_enriched_job(spark, odd)
    assert (first.count(), enriched.count()) == before
    assert len(first.collect()) == before[0]
