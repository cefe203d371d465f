"""Review analytics over deduplicated reviews and review statistics."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.json import parse_payload
from vitrina.functions.text import href_product_id
from vitrina.operators.basic import bronze_valid
from vitrina.operators.dedup import latest_by_key
from vitrina.operators.graph import connected_components
from vitrina.operators.ranking import top_k, top_k_per_group
from vitrina.operators.stats import value_summary
from vitrina.plans import sqltext
from vitrina.plans.silver import (
    PRODUCTS_ENRICHED_SQL,
    REVIEW_STATS_ENRICHED_SQL,
    REVIEWS_ENRICHED_SQL,
    parsed_pages, unnest_reviews,
    products_enriched,
    review_stats_enriched,
    reviews_enriched,
    valid_rows_sql,
)
from vitrina.sources import schemas, tables

# A term is a maximal run of Unicode letters and digits (categories L and N).
TERM_PATTERN = r"[\p{L}\p{N}]+"
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


@F.pandas_udf(T.StringType())
def nfc_lower(text: pd.Series) -> pd.Series:
    """Unicode NFC, then lower case; Spark has no normalisation function, so this one runs in Python
    over Arrow batches."""
    return text.map(lambda t: unicodedata.normalize("NFC", t).lower() if isinstance(t, str) else None)


def review_month(review_date) -> F.Column:
    """``YYYY-MM`` as written when the text starts with a valid date, else NULL."""
    prefix = F.substring(review_date, 1, 10)
    valid = review_date.rlike(DATE_PREFIX) & F.try_to_date(prefix, "yyyy-MM-dd").isNotNull()
    return F.when(valid, F.substring(review_date, 1, 7))


def review_activity_monthly(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews per (section, month) with mean stars and the share of translated reviews."""
    sections = products.select("product_id", "breadcrumb_section")
    joined = reviews.select("product_id", "review_date", "rating", "is_translated").join(sections, "product_id", "left")
    t = F.col("is_translated")
    return joined.groupBy("breadcrumb_section", review_month(F.col("review_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.when(F.count(t) > 0, F.count_if(t == F.lit(True)) / F.count(t)).alias("translated_share"),
    )


def top_review_authors(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most reviews, with mean stars and products reviewed."""
    per = reviews.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.countDistinct("product_id").alias("products"),
    )
    return top_k(per, [F.col("reviews").desc(), F.col("author").asc()], k).select(
        "rank", "author", "reviews", "avg_rating", "products"
    )


def pros_cons_terms(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Per kind (pros, cons): the ``k`` terms used by most reviews."""
    texts = reviews.select(
        F.inline(F.array(
            F.struct(F.lit("pros").alias("kind"), F.col("pros").alias("text")),
            F.struct(F.lit("cons").alias("kind"), F.col("cons").alias("text")),
        ))
    ).where(F.col("text").isNotNull() & (F.col("text") != ""))
    terms = texts.select(
        "kind", F.explode(F.array_distinct(F.regexp_extract_all(nfc_lower(F.col("text")), F.lit(TERM_PATTERN), 0))).alias("term")
    )
    counts = terms.groupBy("kind", "term").agg(F.count(F.lit(1)).alias("reviews"))
    return top_k_per_group(counts, ["kind"], [F.col("reviews").desc(), F.col("term").asc()], k).select(
        "kind", "rank", "term", "reviews"
    )


def review_helpfulness_top(reviews: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most liked reviews of each product."""
    order = [
        F.col("like_count").desc_nulls_last(), F.col("review_date").asc_nulls_last(),
        F.col("author").asc_nulls_last(), F.col("product_name").asc_nulls_last(),
    ]
    ranked = top_k_per_group(reviews.where(F.col("product_id").isNotNull()), ["product_id"], order, k)
    return ranked.select("product_id", "rank", "author", "review_date", "product_name", "like_count", "rating")


def review_listings(bronze: DataFrame) -> DataFrame:
    """``(product_id, review)``: every review on every valid page, with the page's product id."""
    page = F.col("_page")
    linked = parsed_pages(bronze_valid(bronze, "reviews")).select(
        href_product_id(page.getField("self").getField("href")).alias("product_id"), "_reviews"
    )
    items = unnest_reviews(linked, ["product_id"])
    r = F.col("r")
    return items.select(
        "product_id",
        F.struct(r.getField("name").alias("name"), r.getField("reviewDate").alias("date"),
                 r.getField("commodityName").alias("product")).alias("review"),
    ).where(
        F.col("product_id").isNotNull() & r.getField("name").isNotNull()
        & r.getField("reviewDate").isNotNull() & r.getField("commodityName").isNotNull()
    )


def shared_review_product_groups(bronze: DataFrame) -> DataFrame:
    """Product ids linked by listing the same review, grouped into connected components."""
    components = connected_components(review_listings(bronze), "product_id", "review")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").where(F.col("group_size") >= 2).select(
        "product_id", F.col("component").cast("int").alias("group_id"), "group_size"
    )


def star_count_consistency(stats: DataFrame) -> DataFrame:
    """Products whose star breakdown disagrees with the announced rating count or average."""
    stars = [F.coalesce(F.col(f"stars_{k}"), F.lit(0)) for k in range(1, 6)]
    total = stars[0] + stars[1] + stars[2] + stars[3] + stars[4]
    weighted = sum((k + 1) * s for k, s in enumerate(stars))
    checked = stats.select(
        "product_id", "rating_count", total.cast("long").alias("star_total"), "avg_rating",
        F.when(total != 0, weighted / total).alias("star_mean"),
    )
    mean_off = F.col("star_mean").isNotNull() & F.col("avg_rating").isNotNull() & (
        F.abs(F.col("star_mean") - F.col("avg_rating")) > 0.05
    )
    bad = F.col("rating_count").isNull() | (F.col("star_total") != F.col("rating_count")) | mean_off
    return checked.where(bad)


def stats_review_count_gap(bronze: DataFrame) -> DataFrame:
    """Announced review count of each product's latest valid stats row against reviews stored in the
    same batch and source URL."""
    announced = parse_payload(F.col("raw_response"), schemas.REVIEW_STATS).getField("reviewCount").try_cast("int")
    stats = bronze_valid(bronze, "reviewStats").select(
        "commodity_id", "batch_id", "source_url", announced.alias("announced"), "scraped_at", "id"
    )
    latest = latest_by_key(stats, ["commodity_id"], ["scraped_at", "id"], values=["batch_id", "source_url", "announced"])
    value = parse_payload(F.col("raw_response"), schemas.REVIEWS_PAGE).getField("value")
    stored = bronze_valid(bronze, "reviews").select(
        F.col("batch_id").alias("_batch"), F.col("source_url").alias("_url"),
        F.when(value.isNull(), 0).otherwise(F.size(value)).alias("_n"),
    ).groupBy("_batch", "_url").agg(F.sum("_n").alias("stored"))
    cond = latest["batch_id"].eqNullSafe(stored["_batch"]) & (latest["source_url"] == stored["_url"])
    joined = latest.join(stored, cond, "left")
    stored_n = F.coalesce(F.col("stored"), F.lit(0)).cast("long")
    return joined.select(
        "commodity_id", "batch_id", "announced", stored_n.alias("stored"),
        (F.col("announced").cast("long") - stored_n).alias("gap"),
    )


# ---------------------------------------------------------------- jobs


def review_activity_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = tables.bronze(spark, data_dir)
    return review_activity_monthly(reviews_enriched(b), products_enriched(b))


def top_review_authors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_review_authors(reviews_enriched(tables.bronze(spark, data_dir)))


def pros_cons_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pros_cons_terms(reviews_enriched(tables.bronze(spark, data_dir)))


def review_helpfulness_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_helpfulness_top(reviews_enriched(tables.bronze(spark, data_dir)))


def shared_review_product_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_review_product_groups(tables.bronze(spark, data_dir))


def star_count_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_count_consistency(review_stats_enriched(tables.bronze(spark, data_dir)))


def stats_review_count_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats_review_count_gap(tables.bronze(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RE_PE = f"re AS ({REVIEWS_ENRICHED_SQL}), pe AS ({PRODUCTS_ENRICHED_SQL})"

REVIEW_ACTIVITY_MONTHLY_SQL = f"""WITH {_RE_PE},
j AS (SELECT re.*, pe.breadcrumb_section,
        CASE WHEN regexp_matches(review_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND try_strptime(substr(review_date, 1, 10), '%Y-%m-%d') IS NOT NULL
             THEN substr(review_date, 1, 7) END AS month
      FROM re LEFT JOIN pe ON re.product_id = pe.product_id)
SELECT breadcrumb_section, month, count(*) AS reviews, avg(rating) AS avg_rating,
  CASE WHEN count(is_translated) > 0 THEN count(*) FILTER (WHERE is_translated) / count(is_translated) END AS translated_share
FROM j GROUP BY breadcrumb_section, month"""

TOP_REVIEW_AUTHORS_SQL = f"""WITH re AS ({REVIEWS_ENRICHED_SQL}),
a AS (SELECT author, count(*) AS reviews, avg(rating) AS avg_rating, count(DISTINCT product_id) AS products
      FROM re WHERE author IS NOT NULL GROUP BY author)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, author) AS INTEGER) AS rank, author, reviews, avg_rating, products
FROM a ORDER BY reviews DESC, author LIMIT 20"""

PROS_CONS_TERMS_SQL = f"""WITH re AS ({REVIEWS_ENRICHED_SQL}),
t AS (SELECT 'pros' AS kind, pros AS text FROM re UNION ALL SELECT 'cons', cons FROM re),
terms AS (SELECT kind, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(text)), '[\\p{{L}}\\p{{N}}]+'))) AS term
          FROM t WHERE text IS NOT NULL AND text <> ''),
c AS (SELECT kind, term, count(*) AS reviews FROM terms GROUP BY kind, term),
r AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY reviews DESC, term) AS rank FROM c)
SELECT kind, CAST(rank AS INTEGER) AS rank, term, reviews FROM r WHERE rank <= 20"""

REVIEW_HELPFULNESS_TOP_SQL = f"""WITH re AS ({REVIEWS_ENRICHED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY like_count DESC NULLS LAST,
        review_date ASC NULLS LAST, author ASC NULLS LAST, product_name ASC NULLS LAST) AS rank
      FROM re WHERE product_id IS NOT NULL)
SELECT product_id, CAST(rank AS INTEGER) AS rank, author, review_date, product_name, like_count, rating FROM r WHERE rank <= 3"""

STAR_COUNT_CONSISTENCY_SQL = f"""WITH s AS ({REVIEW_STATS_ENRICHED_SQL}),
c AS (SELECT product_id, rating_count, avg_rating,
        coalesce(stars_1, 0) + coalesce(stars_2, 0) + coalesce(stars_3, 0) + coalesce(stars_4, 0) + coalesce(stars_5, 0) AS star_total,
        coalesce(stars_1, 0) + 2 * coalesce(stars_2, 0) + 3 * coalesce(stars_3, 0) + 4 * coalesce(stars_4, 0) + 5 * coalesce(stars_5, 0) AS weighted
      FROM s)
SELECT product_id, rating_count, star_total, avg_rating,
  CASE WHEN star_total <> 0 THEN weighted / star_total END AS star_mean
FROM c
WHERE rating_count IS NULL OR star_total <> rating_count
   OR (star_total <> 0 AND avg_rating IS NOT NULL AND abs(weighted / star_total - avg_rating) > 0.05)"""

STATS_REVIEW_COUNT_GAP_SQL = f"""WITH st AS (
  SELECT commodity_id, batch_id, source_url, {sqltext.as_int("j->>'$.reviewCount'")} AS announced FROM (
    SELECT *, {sqltext.payload()} AS j,
           row_number() OVER (PARTITION BY commodity_id ORDER BY scraped_at DESC, id DESC) AS rn
    FROM ({valid_rows_sql('reviewStats')})) WHERE rn = 1),
pages AS (
  SELECT batch_id, source_url,
    sum(CASE WHEN json_type(j->'$.value') = 'ARRAY' THEN json_array_length(j->'$.value') ELSE 0 END) AS stored
  FROM (SELECT *, {sqltext.payload()} AS j FROM ({valid_rows_sql('reviews')})) GROUP BY batch_id, source_url)
SELECT st.commodity_id, st.batch_id, st.announced, coalesce(pages.stored, 0) AS stored,
  st.announced - coalesce(pages.stored, 0) AS gap
FROM st LEFT JOIN pages ON st.batch_id IS NOT DISTINCT FROM pages.batch_id AND st.source_url = pages.source_url"""


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Per star rating: reviews, share with empty text, median and mean length of the cleaned text."""
    src = reviews.select("rating", F.length("review_text").alias("_len"))
    per = src.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.count_if(F.col("_len") == 0) / F.count(F.lit(1))).alias("empty_share"),
    )
    lengths = value_summary(src.where(F.col("_len") > 0), ["rating"], "_len", {"median_length": 0.5})
    lengths = lengths.select(F.col("rating").alias("_rating"), "median_length", F.col("mean").alias("mean_length"))
    return per.join(lengths, F.col("rating").eqNullSafe(F.col("_rating")), "left").drop("_rating")


def review_length_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_length_by_rating(reviews_enriched(tables.bronze(spark, data_dir)))


REVIEW_LENGTH_BY_RATING_SQL = f"""WITH re AS ({REVIEWS_ENRICHED_SQL}), l AS (SELECT rating, length(review_text) AS len FROM re)
SELECT rating, count(*) AS reviews, count(*) FILTER (WHERE len = 0) / count(*) AS empty_share,
  median(len) FILTER (WHERE len > 0) AS median_length, avg(len) FILTER (WHERE len > 0) AS mean_length
FROM l GROUP BY rating"""


# ISO-8601 review time with optional milliseconds and a UTC offset, e.g. 2022-04-17T09:22:13.000+01:00.
REVIEW_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"


def reviews_per_utc_day(reviews: DataFrame) -> DataFrame:
    """Reviews and mean stars per UTC calendar day of the review time.

    Review dates are written with the writer's UTC offset (``2025-01-07T09:07:14+01:00``); parsing
    them into instants and counting by UTC day keeps one day's activity together. Dates that do not
    parse form a NULL day.
    """
    instant = F.try_to_timestamp(F.col("review_date"), F.lit(REVIEW_DATE_FORMAT))
    utc_day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz")))
    return reviews.groupBy(utc_day.alias("utc_day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating")
    )


def reviews_per_utc_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_per_utc_day(reviews_enriched(tables.bronze(spark, data_dir)))


REVIEWS_PER_UTC_DAY_SQL = f"""WITH re AS ({REVIEWS_ENRICHED_SQL}),
z AS (SELECT rating, regexp_replace(review_date, 'Z$', '+00:00') AS t FROM re),
d AS (SELECT rating, CAST(timezone('UTC', coalesce(try_strptime(t, '%Y-%m-%dT%H:%M:%S%z'),
                                                  try_strptime(t, '%Y-%m-%dT%H:%M:%S.%g%z'))) AS DATE) AS utc_day
      FROM z)
SELECT utc_day, count(*) AS reviews, avg(rating) AS avg_rating FROM d GROUP BY utc_day"""
