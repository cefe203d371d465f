"""Each job against its DuckDB reference SQL over the stored sf0.01 tables (and the odd copy)."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from vitrina.plans import catalog, coverage, discovery, gold, gold_products, ingest, monitoring, profile, reviews, silver

CASES = {
    "silver_product": (silver.silver_product_job, silver.SILVER_PRODUCT_SQL),
    "silver_review_stats": (silver.silver_review_stats_job, silver.SILVER_REVIEW_STATS_SQL),
    "silver_review": (silver.silver_review_job, silver.SILVER_REVIEW_SQL),
    "silver_flat_layer": (silver.silver_flat_layer_job, silver.SILVER_FLAT_LAYER_SQL),
    "products_enriched": (silver.products_enriched_job, silver.PRODUCTS_ENRICHED_SQL),
    "review_stats_enriched": (silver.review_stats_enriched_job, silver.REVIEW_STATS_ENRICHED_SQL),
    "reviews_enriched": (silver.reviews_enriched_job, silver.REVIEWS_ENRICHED_SQL),
    "spec_rows": (silver.spec_rows_job, silver.SPEC_ROWS_SQL),
    "latest_valid_responses": (silver.latest_valid_responses_job, silver.LATEST_VALID_RESPONSES_SQL),
    "silver_enriched_layer": (silver.silver_enriched_layer_job, silver.SILVER_ENRICHED_LAYER_SQL),
    "gold_price_features": (gold.gold_price_features_job, gold.GOLD_PRICE_FEATURES_SQL),
    "gold_price_features_latest": (gold.gold_price_features_latest_job, gold.GOLD_PRICE_FEATURES_LATEST_SQL),
    "gold_product": (gold_products.gold_product_job, gold_products.GOLD_PRODUCT_SQL),
    "gold_top_product": (gold_products.gold_top_product_job, gold_products.GOLD_TOP_PRODUCT_SQL),
    "gold_category_stats": (gold_products.gold_category_stats_job, gold_products.GOLD_CATEGORY_STATS_SQL),
    "missing_calls_plan": (coverage.missing_calls_plan_job, coverage.MISSING_CALLS_PLAN_SQL),
    "silver_dictionary_check": (coverage.silver_dictionary_check_job, coverage.SILVER_DICTIONARY_CHECK_SQL),
    "table_profile": (profile.table_profile_job, profile.TABLE_PROFILE_SQL),
    "null_summary": (profile.null_summary_job, profile.NULL_SUMMARY_SQL),
    "price_describe": (profile.price_describe_job, profile.PRICE_DESCRIBE_SQL),
    "price_histogram": (profile.price_histogram_job, profile.PRICE_HISTOGRAM_SQL),
    "log_price_histogram": (profile.log_price_histogram_job, profile.LOG_PRICE_HISTOGRAM_SQL),
    "feature_correlations": (profile.feature_correlations_job, profile.FEATURE_CORRELATIONS_SQL),
    "price_by_section": (profile.price_by_section_job, profile.PRICE_BY_SECTION_SQL),
    "price_by_eshop": (profile.price_by_eshop_job, profile.PRICE_BY_ESHOP_SQL),
    "price_box_by_rating": (profile.price_box_by_rating_job, profile.PRICE_BOX_BY_RATING_SQL),
    "top_warranties": (profile.top_warranties_job, profile.TOP_WARRANTIES_SQL),
    "product_price_history": (catalog.product_price_history_job, catalog.PRODUCT_PRICE_HISTORY_SQL),
    "price_change_events": (catalog.price_change_events_job, catalog.PRICE_CHANGE_EVENTS_SQL),
    "discount_leaders": (catalog.discount_leaders_job, catalog.DISCOUNT_LEADERS_SQL),
    "category_rollup": (catalog.category_rollup_job, catalog.CATEGORY_ROLLUP_SQL),
    "producer_summary": (catalog.producer_summary_job, catalog.PRODUCER_SUMMARY_SQL),
    "in_stock_share_by_section": (catalog.in_stock_share_by_section_job, catalog.IN_STOCK_SHARE_BY_SECTION_SQL),
    "price_outliers_by_section": (catalog.price_outliers_by_section_job, catalog.PRICE_OUTLIERS_BY_SECTION_SQL),
    "spec_param_coverage": (catalog.spec_param_coverage_job, catalog.SPEC_PARAM_COVERAGE_SQL),
    "review_activity_monthly": (reviews.review_activity_monthly_job, reviews.REVIEW_ACTIVITY_MONTHLY_SQL),
    "top_review_authors": (reviews.top_review_authors_job, reviews.TOP_REVIEW_AUTHORS_SQL),
    "pros_cons_terms": (reviews.pros_cons_terms_job, reviews.PROS_CONS_TERMS_SQL),
    "review_helpfulness_top": (reviews.review_helpfulness_top_job, reviews.REVIEW_HELPFULNESS_TOP_SQL),
    "star_count_consistency": (reviews.star_count_consistency_job, reviews.STAR_COUNT_CONSISTENCY_SQL),
    "stats_review_count_gap": (reviews.stats_review_count_gap_job, reviews.STATS_REVIEW_COUNT_GAP_SQL),
    "failed_calls_retry": (monitoring.failed_calls_retry_job, monitoring.FAILED_CALLS_RETRY_SQL),
    "incomplete_pagination": (monitoring.incomplete_pagination_job, monitoring.INCOMPLETE_PAGINATION_SQL),
    "orphan_bronze_rows": (monitoring.orphan_bronze_rows_job, monitoring.ORPHAN_BRONZE_ROWS_SQL),
    "bronze_quarantine": (monitoring.bronze_quarantine_job, monitoring.BRONZE_QUARANTINE_SQL),
    "late_bronze_rows": (monitoring.late_bronze_rows_job, monitoring.LATE_BRONZE_ROWS_SQL),
    "batch_endpoint_health": (monitoring.batch_endpoint_health_job, monitoring.BATCH_ENDPOINT_HEALTH_SQL),
    "top_products_by_calls": (monitoring.top_products_by_calls_job, monitoring.TOP_PRODUCTS_BY_CALLS_SQL),
    "product_first_seen": (monitoring.product_first_seen_job, monitoring.PRODUCT_FIRST_SEEN_SQL),
    "queue_oldest_pending": (discovery.queue_oldest_pending_job, discovery.QUEUE_OLDEST_PENDING_SQL),
    "queue_ready_batch": (discovery.queue_ready_batch_job, discovery.QUEUE_READY_BATCH_SQL),
    "queue_drain_schedule": (discovery.queue_drain_schedule_job, discovery.QUEUE_DRAIN_SCHEDULE_SQL),
    "queue_mark_processed": (discovery.queue_mark_processed_job, discovery.QUEUE_MARK_PROCESSED_SQL),
    "queue_backfill_ids": (discovery.queue_backfill_ids_job, discovery.QUEUE_BACKFILL_IDS_SQL),
    "queue_status_report": (discovery.queue_status_report_job, discovery.QUEUE_STATUS_REPORT_SQL),
    "url_id_conflicts": (discovery.url_id_conflicts_job, discovery.URL_ID_CONFLICTS_SQL),
    "page_tokens": (ingest.page_tokens_job, ingest.PAGE_TOKENS_SQL),
    "batch_summary": (ingest.batch_summary_job, ingest.BATCH_SUMMARY_SQL),
    "response_decode": (ingest.response_decode_job, ingest.RESPONSE_DECODE_SQL),
    "bronze_dedup_replays": (ingest.bronze_dedup_replays_job, ingest.BRONZE_DEDUP_REPLAYS_SQL),
    "plan_next_batch": (ingest.plan_next_batch_job, ingest.PLAN_NEXT_BATCH_SQL),
    "queue_missing_ids": (discovery.queue_missing_ids_job, discovery.QUEUE_MISSING_IDS_SQL),
    "gold_preview": (profile.gold_preview_job, profile.GOLD_PREVIEW_SQL),
    "section_price_by_batch": (catalog.section_price_by_batch_job, catalog.SECTION_PRICE_BY_BATCH_SQL),
    "review_length_by_rating": (reviews.review_length_by_rating_job, reviews.REVIEW_LENGTH_BY_RATING_SQL),
    "price_change_by_batch": (catalog.price_change_by_batch_job, catalog.PRICE_CHANGE_BY_BATCH_SQL),
    "reviews_per_utc_day": (reviews.reviews_per_utc_day_job, reviews.REVIEWS_PER_UTC_DAY_SQL),
    "stock_change_events": (catalog.stock_change_events_job, catalog.STOCK_CHANGE_EVENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder, sf001):
    data_dir = f"{os.path.dirname(sf001)}/{folder}"
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), duck(data_dir), sql)
