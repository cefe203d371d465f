"""Predicted stars: error on held-out reviews, independence of their ratings, and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrina.plans.review_stars import missing_review_stars
from vitrina.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wording_explains_held_out_stars(spark, request, folder):
    reviews = read_table(spark, request.getfixturevalue(folder), "review_export")
    found = missing_review_stars(reviews).toPandas()
    assert len(found) == reviews.count() and found.predicted_rating.between(1, 5).all()
    assert (found.final_rating == found.stated_rating.fillna(found.predicted_rating)).all()
    rated = found[found.stated_rating.notna()]
    base, held = rated[~rated.is_holdout].stated_rating.mean(), rated[rated.is_holdout]
    assert ((held.stated_rating - held.predicted_rating) ** 2).mean() <= 0.7 * ((held.stated_rating - base) ** 2).mean()
    other = reviews.withColumn("rating", F.when(F.col("review_id") % 5 == 0, 1.0).otherwise(F.col("rating")))
    again = missing_review_stars(other).toPandas().set_index("review_id").predicted_rating
    assert (again - found.set_index("review_id").predicted_rating).abs().max() <= 0.011


def test_tables_without_ratings_or_words(spark):
    schema = "review_id long, rating double, review_text string, pros array<string>, cons array<string>"
    unrated = spark.createDataFrame([(1, None, "fine", None, None), (5, 4.0, None, [], [None])], schema)
    assert [(r[3], r[4]) for r in missing_review_stars(unrated).orderBy("review_id").collect()] == [(3.0, 3.0), (3.0, 4.0)]
    wordless = spark.createDataFrame([(1, 4.0, None, None, None), (2, 4.0, "", None, None), (3, 0.0, "?!", None, None)], schema)
    assert [r[4] for r in missing_review_stars(wordless).collect()] == [4.0] * 3
    assert missing_review_stars(unrated.limit(0)).isEmpty()
