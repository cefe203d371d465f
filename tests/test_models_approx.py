"""Learned and approximate jobs, checked by held-out accuracy and by their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from vitrina.plans import gold, models, profile, silver
from vitrina.sources import tables


def test_price_model_beats_section_median(spark, sf001):
    gl = gold.gold_price_features_latest(tables.bronze(spark, sf001)).cache()
    pred = models.price_model(gl).join(
        gl.select("product_id", F.col("price").cast("double").alias("price"), "breadcrumb_section"), "product_id"
    ).toPandas()
    assert len(pred) == gl.count() and (pred.predicted_price > 0).all()
    train, hold = pred[~pred.is_holdout], pred[pred.is_holdout]
    assert (hold.product_id % 5 == 0).all() and not (train.product_id % 5 == 0).any()
    medians = train.groupby("breadcrumb_section").price.median()
    baseline = hold.breadcrumb_section.map(medians).fillna(train.price.median())
    model_err = np.median(np.abs(np.log10(hold.predicted_price) - np.log10(hold.price)))
    base_err = np.median(np.abs(np.log10(baseline) - np.log10(hold.price)))
    assert model_err < base_err


def test_review_rating_model_predicts_star_classes(spark, sf001):
    out = models.review_rating_model(silver.reviews_enriched(tables.bronze(spark, sf001))).toPandas()
    assert set(out.predicted_rating.unique()) <= {1.0, 2.0, 3.0, 4.0, 5.0}
    hold = out[out.is_holdout]
    assert 0 < len(hold) < len(out)
    assert np.abs(hold.predicted_rating - hold.rating).mean() < 2.0


def test_approx_quantiles_within_rank_error(spark, sf001):
    g = gold.gold_price_features_job(spark, sf001)
    approx = {r.breadcrumb_section: r for r in profile.approx_price_quantiles_by_section(g).collect()}
    prices = g.select("breadcrumb_section", F.col("price").cast("double").alias("p")).toPandas()
    for section, vals in prices.groupby("breadcrumb_section").p:
        s = np.sort(vals.to_numpy())
        n = len(s)
        row = approx[section]
        assert row.n == n
        last = -np.inf
        for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)]:
            v = getattr(row, name)
            ranks = np.nonzero(s == v)[0] + 1
            assert len(ranks) > 0 and np.any(np.abs(ranks - p * n) <= 0.01 * n + 1)
            assert v >= last
            last = v


def test_approx_distinct_reviewers_within_five_percent(spark, sf001):
    b = tables.bronze(spark, sf001)
    got = {r.breadcrumb_section: r for r in profile.approx_distinct_reviewers_by_section(
        silver.silver_review(b), silver.products_enriched(b)).collect()}
    reviews = silver.silver_review(b).where(F.col("author").isNotNull()).select("product_id", "author").toPandas()
    sections = silver.products_enriched(b).select("product_id", "breadcrumb_section").toPandas()
    joined = reviews.merge(sections, on="product_id", how="left")
    joined["breadcrumb_section"] = joined.breadcrumb_section.astype(object).where(joined.breadcrumb_section.notna(), None)
    for section, grp in joined.groupby("breadcrumb_section", dropna=False):
        key = None if pd.isna(section) else section
        exact = grp.author.nunique()
        assert got[key].reviews == len(grp)
        assert abs(got[key].reviewers - exact) <= 0.05 * exact
