"""Stars for exported reviews that came without any, learned from the wording of the rated ones.

Words of the text, the pros and the cons are separate features of a ridge regression on the stars, so a
word may speak for a product in one place and against it in another. Every fifth review is held out and
never learned from. Training is distributed; its model has one weight per hashed word.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources.tables import read_table

LOWEST, HIGHEST = 1.0, 5.0
HOLDOUT_MOD = 5
FEATURES, RIDGE = 1 << 18, 0.02


def tagged_words(text: Column, tag: str) -> Column:
    """Lower-case words of a text, each marked with the part of the review it stands in."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit(f"{tag}:"), w))


def missing_review_stars(reviews: DataFrame) -> DataFrame:
    """Stated, predicted and final stars of every review.

    Stars outside 1 to 5 count as missing. Reviews without any words get the model's base value, and
    without a single rated review to learn from, every prediction is the middle of the scale.
    Predictions are rounded to hundredths, so that reruns agree.
    """
    stated = F.when(F.col("rating").between(LOWEST, HIGHEST), F.col("rating"))
    words = F.concat(tagged_words(F.col("review_text"), "text"), tagged_words(F.concat_ws(" ", "pros"), "pro"),
                     tagged_words(F.concat_ws(" ", "cons"), "con"))
    rows = reviews.select("review_id", (F.pmod("review_id", F.lit(HOLDOUT_MOD)) == 0).alias("is_holdout"),
                          stated.alias("stated_rating"), words.alias("words"))
    rows = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows)
    rated = rows.where(~F.col("is_holdout") & F.col("stated_rating").isNotNull())
    if rated.isEmpty():
        scored = rows.withColumn("prediction", F.lit((LOWEST + HIGHEST) / 2))
    else:
        regression = LinearRegression(labelCol="stated_rating", regParam=RIDGE, standardization=False, maxIter=50)
        scored = regression.fit(rated).transform(rows)
    predicted = F.round(F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), "prediction")), 2)
    return scored.select("review_id", "is_holdout", "stated_rating", predicted.alias("predicted_rating")).withColumn(
        "final_rating", F.coalesce("stated_rating", "predicted_rating"))


def missing_review_stars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_review_stars(read_table(spark, data_dir, "review_export"))
