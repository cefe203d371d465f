"""Learning jobs on the gold features and on review texts, with Spark ML (trained on the cluster).

``price_model`` predicts ``log10(price)`` from catalog, producer, store, sales, warranty and review
features. Categorical values are hashed into indicator features, so that no list of values has to be
gathered, numeric ones get a missing flag, and a ridge-regularised linear regression in log space learns
the effects: with breadcrumb levels it amounts to shrunken per-category price levels. Products with ``product_id % 5 == 0`` are held out.

``review_rating_model`` predicts a review's stars from its text, pros and cons with hashed term
frequencies weighted by IDF and a multinomial logistic regression; reviews are held out by a hash of
their key.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.plans.gold import gold_price_features_latest
from vitrina.plans.silver import reviews_enriched
from vitrina.sources import tables

CATEGORICAL = ["breadcrumb_section", "breadcrumb_category", "breadcrumb_subcategory", "eshop", "warranty",
               "producer_id"]
NUMERIC = ["sales", "rating", "review_count", "avg_rating", "recommendation_rate", "complaint_rate"]
HOLDOUT_MOD = 5
#: Few enough for the regression to be solved in one pass over the data; values that share a feature share its effect.
CATEGORY_FEATURES = 1 << 11


def price_features(gold: DataFrame) -> DataFrame:
    """Model inputs: label ``log10(price)``, categorical text, numeric values with missing flags."""
    cols = [F.col("product_id"), F.col("price").cast("double").alias("price"),
            (F.col("product_id") % HOLDOUT_MOD == 0).alias("is_holdout"),
            F.log10(F.col("price").cast("double")).alias("label")]
    cols += [F.coalesce(F.col(c).cast("string"), F.lit("(missing)")).alias(f"{c}_txt") for c in CATEGORICAL]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"{c}_val") for c in NUMERIC]
    cols += [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC]
    cols += [F.coalesce(F.col("in_stock").cast("double"), F.lit(0.5)).alias("in_stock_val")]
    return gold.where(F.col("price") > 0).select(*cols)


def price_pipeline(reg_param: float = 0.01, elastic_net: float = 0.0) -> Pipeline:
    hasher = FeatureHasher(inputCols=[f"{c}_txt" for c in CATEGORICAL], outputCol="categories", numFeatures=CATEGORY_FEATURES)
    inputs = ["categories", *[f"{c}_val" for c in NUMERIC], *[f"{c}_missing" for c in NUMERIC], "in_stock_val"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                  elasticNetParam=elastic_net, standardization=False, maxIter=100)
    return Pipeline(stages=[hasher, assembler, regression])


def price_model(gold_latest: DataFrame) -> DataFrame:
    """Fit on the training products, predict every product: ``product_id, is_holdout, predicted_price``."""
    feats = price_features(gold_latest)
    model = price_pipeline().fit(feats.where(~F.col("is_holdout")))
    scored = model.transform(feats)
    return scored.select("product_id", "is_holdout", F.pow(F.lit(10.0), F.col("prediction")).alias("predicted_price"))


def review_key_hash() -> F.Column:
    return F.xxhash64("author", "review_date", "product_name")


def review_rating_model(reviews: DataFrame, num_features: int = 1 << 16, reg_param: float = 0.3) -> DataFrame:
    """Predicted stars for every review with a rating; the holdout fifth is never trained on.

    The regularisation is strong on purpose: where wording carries little signal the model falls back
    to the class prior instead of fitting noise.
    """
    labelled = reviews.where(F.col("rating").isNotNull()).select(
        "product_id", "author", "review_date", "product_name", "rating",
        (F.pmod(review_key_hash(), F.lit(HOLDOUT_MOD)) == 0).alias("is_holdout"),
        F.concat_ws(" ", F.coalesce("review_text", F.lit("")), F.lit("pro:"), F.col("pros"),
                    F.lit("con:"), F.col("cons")).alias("text"),
        F.round(F.col("rating")).cast("int").cast("double").alias("label"),
    )
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}:]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg_param,
                           family="multinomial"),
    ])
    model = pipeline.fit(labelled.where(~F.col("is_holdout")))
    return model.transform(labelled).select(
        "product_id", "author", "review_date", "product_name", "is_holdout", "rating",
        F.col("prediction").alias("predicted_rating"),
    )


def price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_model(gold_price_features_latest(tables.bronze(spark, data_dir)))


def review_rating_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_rating_model(reviews_enriched(tables.bronze(spark, data_dir)))
