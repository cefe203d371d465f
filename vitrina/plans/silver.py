"""Silver layers built from the bronze log.

Two layers exist, with different rules:

* **Flat** (``silver_product``, ``silver_review_stats``, ``silver_review``): one typed row per valid
  response (status 200 with a payload), duplicates kept, product id taken from the bronze row. These
  are pure projections of bronze: one scan with pushed filters, one ``from_json`` per payload, no
  shuffle.
* **Enriched** (``products_enriched``, ``review_stats_enriched``, ``reviews_enriched``): one current
  row per product (or per review) from every payload, whatever its status, with the id taken from
  the payload itself. The latest row by ``(scraped_at, id)`` survives, and discount, breadcrumbs,
  specification map and star counts are derived from that surviving row only.

Casting rules are the same everywhere: payload leaves arrive as text and are cast with
``try_cast``, so ``12`` and ``"12"`` give 12 while ``4.5`` or ``"x"`` for an int give NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.json import json_path, object_array, parse_payload
from vitrina.functions.scalar import breadcrumb_levels, discount_pct
from vitrina.functions.text import href_product_id, join_list, normalize_whitespace
from vitrina.operators.basic import array_unnest, bronze_valid, bronze_with_payload, typed
from vitrina.plans import sqltext
from vitrina.operators.dedup import latest_by_key
from vitrina.operators.nested import spec_map, star_counts, whole_parameter_groups
from vitrina.session import snapshot_path
from vitrina.sources import schemas, tables
from vitrina.sources.files import path_overwrite, table_replace

LATEST = ["scraped_at", "id"]

# Flat product columns: (payload field under data, type or None for text, column name).
PRODUCT_FIELDS = [
    ("name", None, "name"),
    ("code", None, "code"),
    ("gaPrice", "decimal(18,4)", "price"),
    ("cpriceNoCurrency", "decimal(18,4)", "original_price"),
    ("categoryName", None, "category"),
    ("gaCategory", None, "parent_category"),
    ("rating", "double", "rating"),
    ("sales", "int", "sales"),
    ("warranty", None, "warranty"),
    ("is_in_stock", "boolean", "in_stock"),
    ("avail", None, "availability"),
    ("spec", None, "spec_summary"),
    ("eshop", None, "eshop"),
    ("producerId", "int", "producer_id"),
    ("categoryId", "int", "category_id"),
]

STATS_FIELDS = [
    ("name", None, "name"),
    ("ratingAverage", "double", "avg_rating"),
    ("ratingCount", "int", "rating_count"),
    ("reviewCount", "int", "review_count"),
    ("recommendationRate", "double", "recommendation_rate"),
    ("purchaseCountFormatted", None, "purchase_count_text"),
]

REVIEW_FIELDS = [
    ("name", None, "author"),
    ("rating", "double", "rating"),
    ("description", None, "review_text"),
    ("reviewDate", None, "review_date"),
    ("positives", None, "pros"),
    ("negatives", None, "cons"),
    ("likeCount", "int", "like_count"),
    ("isTranslated", "boolean", "is_translated"),
    ("commodityName", None, "product_name"),
]


def _field(struct_col, name: str, data_type: str | None):
    c = struct_col.getField(name)
    return typed(c, data_type) if data_type else c


# ---------------------------------------------------------------- flat layer


def breadcrumb(data, text):
    """Breadcrumb entries of a parsed detail payload, given with its text; entries that are no objects are NULL."""
    return object_array(data.getField("breadcrumb"), text, "$.data.breadcrumb", schemas.BREADCRUMB.elementType)


def product_columns(data, text) -> list:
    """Typed flat product columns of a payload's ``data`` struct and its text (without the id)."""
    cols = [_field(data, f, t).alias(a) for f, t, a in PRODUCT_FIELDS]
    return cols + breadcrumb_levels(breadcrumb(data, text))


def stats_columns(payload) -> list:
    cols = [_field(payload, f, t).alias(a) for f, t, a in STATS_FIELDS]
    complaint = payload.getField("complaint")
    return cols + [
        typed(complaint.getField("rate"), "double").alias("complaint_rate"),
        complaint.getField("description").alias("complaint_description"),
    ]


def flatten_products(rows: DataFrame, *keep: str) -> DataFrame:
    """Typed product rows from ``(commodity_id, raw_response)`` rows, with the columns ``keep`` of these."""
    data = parse_payload(F.col("raw_response"), schemas.PRODUCT_DETAIL).getField("data")
    return rows.select(F.col("commodity_id").alias("product_id"), *keep, *product_columns(data, F.col("raw_response")))


def flatten_stats(rows: DataFrame) -> DataFrame:
    """Typed review-statistics rows from ``(commodity_id, raw_response)`` rows."""
    payload = parse_payload(F.col("raw_response"), schemas.REVIEW_STATS)
    return rows.select(F.col("commodity_id").alias("product_id"), *stats_columns(payload))


def silver_product(bronze: DataFrame) -> DataFrame:
    """One typed row per valid product-detail response, duplicates kept."""
    return flatten_products(bronze_valid(bronze, "productDetail"))


def silver_review_stats(bronze: DataFrame) -> DataFrame:
    """One typed row per valid review-statistics response, duplicates kept."""
    return flatten_stats(bronze_valid(bronze, "reviewStats"))


def silver_review(bronze: DataFrame) -> DataFrame:
    """One typed row per review element on every valid review page, duplicates kept."""
    pages = parsed_pages(bronze_valid(bronze, "reviews"), F.col("commodity_id").alias("product_id"))
    items = unnest_reviews(pages, ["product_id"])
    return items.select("product_id", *[_field(F.col("r"), f, t).alias(a) for f, t, a in REVIEW_FIELDS])


def unnest_reviews(pages: DataFrame, keep: list[str], with_position: bool = False) -> DataFrame:
    """One row per element of each page's review array, in column ``r``.

    An element that is no object gives a row of NULLs and leaves the others of its page alone.
    """
    return array_unnest(pages, "_reviews", keep, "r", with_position)


def parsed_pages(rows: DataFrame, *keep) -> DataFrame:
    """Review-page rows with the payload parsed once into column ``_page`` and its reviews in ``_reviews``.

    Later selects take both the link and the review array from columns; referencing the parse
    expression twice next to a generator would make Spark parse each page again for every review.
    """
    parsed = rows.select(*keep, "raw_response", parse_payload(F.col("raw_response"), schemas.PARSED_REVIEWS_PAGE).alias("_page"))
    reviews = object_array(F.col("_page").getField("value"), F.col("raw_response"), "$.value", schemas.REVIEW_ITEM)
    return parsed.withColumn("_reviews", reviews).drop("raw_response")


def layer_row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- enriched layer


def current_details(bronze: DataFrame) -> DataFrame:
    """``(product_id, data, breadcrumb, groups)``: the latest detail payload of each product id found in ``data.id``.

    The id is read with a path lookup, the latest raw row per product is kept, and only those
    survivors are parsed in full: one full parse per product instead of one per fetch.
    """
    rows = bronze_with_payload(bronze, "productDetail").select(
        typed(json_path(F.col("raw_response"), "$.data.id"), "int").alias("product_id"), "raw_response", *LATEST
    ).where(F.col("product_id").isNotNull())
    latest = latest_by_key(rows, ["product_id"], LATEST, values=["raw_response"])
    data, text = F.col("data"), F.col("raw_response")
    parsed = latest.select("product_id", text, parse_payload(text, schemas.PRODUCT_DETAIL).getField("data").alias("data"))
    groups = whole_parameter_groups(data.getField("parameterGroups"), text, "$.data.parameterGroups")
    return parsed.select("product_id", "data", breadcrumb(data, text).alias("breadcrumb"), groups.alias("groups"))


def products_enriched(bronze: DataFrame) -> DataFrame:
    """One current row per product, with discount, breadcrumb levels and specification map."""
    d = F.col("data")
    price = typed(d.getField("gaPrice"), "double")
    original = typed(d.getField("cpriceNoCurrency"), "double")
    return current_details(bronze).select(
        "product_id",
        d.getField("name").alias("name"),
        d.getField("code").alias("code"),
        d.getField("catalog_number").alias("catalog_number"),
        price.alias("price"),
        original.alias("original_price"),
        typed(d.getField("categoryId"), "int").alias("category_id"),
        d.getField("categoryName").alias("category"),
        d.getField("gaCategory").alias("parent_category"),
        typed(d.getField("rating"), "double").alias("rating"),
        typed(d.getField("ratingCount"), "int").alias("rating_count"),
        typed(d.getField("sales"), "int").alias("sales"),
        d.getField("warranty").alias("warranty"),
        typed(d.getField("is_in_stock"), "boolean").alias("is_in_stock"),
        d.getField("avail").alias("availability_text"),
        d.getField("spec").alias("spec_summary"),
        d.getField("eshop").alias("eshop"),
        typed(d.getField("producerId"), "int").alias("producer_id"),
        discount_pct(original, price).alias("discount_pct"),
        *breadcrumb_levels("breadcrumb"),
        spec_map(F.col("groups")).alias("specs"),
    )


def spec_rows(bronze: DataFrame) -> DataFrame:
    """Specification parameters of each product's current payload as name–value rows."""
    groups = current_details(bronze).select(
        "product_id", F.posexplode("groups").alias("group_pos", "g")
    )
    params = groups.select(
        "product_id", "group_pos", F.posexplode(F.col("g").getField("params")).alias("param_pos", "p")
    )
    value = F.get(F.col("p").getField("values"), 0).getField("desc")
    return params.select(
        "product_id",
        F.col("group_pos").cast("int").alias("group_pos"),
        F.col("param_pos").cast("int").alias("param_pos"),
        F.col("p").getField("name").alias("param_name"),
        value.alias("param_value"),
    ).where(F.col("param_name").isNotNull() & F.col("param_value").isNotNull())


def review_stats_enriched(bronze: DataFrame) -> DataFrame:
    """One current review-statistics row per product (id from ``self.href``), with star counts."""
    rows = bronze_with_payload(bronze, "reviewStats").select(
        href_product_id(json_path(F.col("raw_response"), "$.self.href")).alias("product_id"), "raw_response", *LATEST
    ).where(F.col("product_id").isNotNull())
    latest = latest_by_key(rows, ["product_id"], LATEST, values=["raw_response"]).select(
        "product_id", "raw_response", parse_payload(F.col("raw_response"), schemas.REVIEW_STATS).alias("p")
    )
    p = F.col("p")
    stats = stats_columns(p)
    return latest.select(
        "product_id",
        *stats[:6],
        typed(p.getField("showPurchaseCount"), "boolean").alias("showPurchaseCount"),
        *stats[6:],
        *star_counts(object_array(p.getField("ratings"), F.col("raw_response"), "$.ratings", schemas.STAR_COUNT)),
    )


def reviews_enriched(bronze: DataFrame) -> DataFrame:
    """Deduplicated reviews over all pages and products, with clean text and joined pros and cons.

    Key: ``(author, review_date, product_name)`` compared exactly, NULL equal to NULL; the product id is
    not part of it, so a review listed under two ids survives once. The survivor comes from the row
    with the greatest ``(scraped_at, id)``, then the last array position.
    """
    page = F.col("_page")
    linked = parsed_pages(bronze_with_payload(bronze, "reviews"), *LATEST).select(
        href_product_id(page.getField("self").getField("href")).alias("product_id"), "_reviews", *LATEST
    )
    items = unnest_reviews(linked, ["product_id", *LATEST], with_position=True)
    r = F.col("r")
    keyed = items.select(
        r.getField("name").alias("author"),
        r.getField("reviewDate").alias("review_date"),
        r.getField("commodityName").alias("product_name"),
        "product_id", "r", "scraped_at", "id", "pos",
    )
    survivors = latest_by_key(keyed, ["author", "review_date", "product_name"], ["scraped_at", "id", "pos"],
                              values=["product_id", "r"])
    return survivors.select(
        "product_id",
        "author",
        typed(r.getField("rating"), "double").alias("rating"),
        normalize_whitespace(r.getField("description")).alias("review_text"),
        join_list(r.getField("positives")).alias("pros"),
        join_list(r.getField("negatives")).alias("cons"),
        "review_date",
        typed(r.getField("likeCount"), "int").alias("like_count"),
        typed(r.getField("isTranslated"), "boolean").alias("is_translated"),
        "product_name",
    )


def latest_valid_responses(bronze: DataFrame) -> DataFrame:
    """Per (product, endpoint), the latest successful detail or statistics response, all columns."""
    candidates = bronze_valid(bronze).where(F.col("endpoint").isin("productDetail", "reviewStats"))
    latest = latest_by_key(candidates, ["commodity_id", "endpoint"], LATEST)
    return latest.select(*schemas.BRONZE_COLUMNS)


# ---------------------------------------------------------------- jobs


def write_flat_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a new version and let the table name point to it; results that read an earlier one stay readable."""
    return table_replace(df, name, snapshot_path(spark, f"tables/{name}"))


def silver_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild table ``silver_product`` from bronze and return it."""
    return write_flat_table(spark, silver_product(tables.bronze(spark, data_dir)), "silver_product")


def silver_review_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild table ``silver_review_stats`` from bronze and return it."""
    return write_flat_table(spark, silver_review_stats(tables.bronze(spark, data_dir)), "silver_review_stats")


def silver_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild table ``silver_review`` from bronze and return it."""
    return write_flat_table(spark, silver_review(tables.bronze(spark, data_dir)), "silver_review")


def silver_flat_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three flat silver tables and report their row counts (read from the tables)."""
    b = tables.bronze(spark, data_dir)
    written = {
        "silver_product": write_flat_table(spark, silver_product(b), "silver_product"),
        "silver_review_stats": write_flat_table(spark, silver_review_stats(b), "silver_review_stats"),
        "silver_review": write_flat_table(spark, silver_review(b), "silver_review"),
    }
    return layer_row_counts(written)


def write_enriched(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = snapshot_path(spark, f"enriched/{name}")
    path_overwrite(df, path)
    return spark.read.parquet(path)


def products_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_enriched(spark, products_enriched(tables.bronze(spark, data_dir)), "products_enriched")


def review_stats_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_enriched(spark, review_stats_enriched(tables.bronze(spark, data_dir)), "review_stats_enriched")


def reviews_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_enriched(spark, reviews_enriched(tables.bronze(spark, data_dir)), "reviews_enriched")


def spec_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spec_rows(tables.bronze(spark, data_dir))


def latest_valid_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_valid_responses(tables.bronze(spark, data_dir))


def silver_enriched_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three enriched tables to their paths and report row counts of what was written."""
    b = tables.bronze(spark, data_dir)
    written = {
        "products_enriched": write_enriched(spark, products_enriched(b), "products_enriched"),
        "review_stats_enriched": write_enriched(spark, review_stats_enriched(b), "review_stats_enriched"),
        "reviews_enriched": write_enriched(spark, reviews_enriched(b), "reviews_enriched"),
    }
    return layer_row_counts(written)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def flat_product_sql(rows: str) -> str:
    """Flat product columns over ``rows`` (SQL yielding commodity_id and raw_response)."""
    return f"""
WITH v AS (SELECT commodity_id, {sqltext.payload()} AS j FROM ({rows}))
SELECT commodity_id AS product_id,
  j->>'$.data.name' AS name, j->>'$.data.code' AS code,
  {sqltext.as_decimal("j->>'$.data.gaPrice'")} AS price,
  {sqltext.as_decimal("j->>'$.data.cpriceNoCurrency'")} AS original_price,
  j->>'$.data.categoryName' AS category, j->>'$.data.gaCategory' AS parent_category,
  {sqltext.as_double("j->>'$.data.rating'")} AS rating,
  {sqltext.as_int("j->>'$.data.sales'")} AS sales,
  j->>'$.data.warranty' AS warranty,
  {sqltext.as_bool("j->>'$.data.is_in_stock'")} AS in_stock,
  j->>'$.data.avail' AS availability, j->>'$.data.spec' AS spec_summary, j->>'$.data.eshop' AS eshop,
  {sqltext.as_int("j->>'$.data.producerId'")} AS producer_id,
  {sqltext.as_int("j->>'$.data.categoryId'")} AS category_id,
  j->>'$.data.breadcrumb[0].category.name' AS breadcrumb_section,
  j->>'$.data.breadcrumb[1].category.name' AS breadcrumb_category,
  j->>'$.data.breadcrumb[2].category.name' AS breadcrumb_subcategory
FROM v
"""


def valid_rows_sql(endpoint: str) -> str:
    return (f"SELECT * FROM bronze_raw_responses WHERE endpoint = '{endpoint}' "
            "AND http_status = 200 AND raw_response IS NOT NULL")


def latest_valid_sql(endpoint: str) -> str:
    return f"""SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY commodity_id ORDER BY scraped_at DESC, id DESC) AS _rn
  FROM ({valid_rows_sql(endpoint)})) WHERE _rn = 1"""


SILVER_PRODUCT_SQL = flat_product_sql(valid_rows_sql("productDetail"))


def flat_stats_sql(rows: str) -> str:
    """Flat review-statistics columns over ``rows`` (commodity_id, raw_response)."""
    return f"""
WITH v AS (SELECT commodity_id, {sqltext.payload()} AS j FROM ({rows}))
SELECT commodity_id AS product_id, j->>'$.name' AS name,
  {sqltext.as_double("j->>'$.ratingAverage'")} AS avg_rating,
  {sqltext.as_int("j->>'$.ratingCount'")} AS rating_count,
  {sqltext.as_int("j->>'$.reviewCount'")} AS review_count,
  {sqltext.as_double("j->>'$.recommendationRate'")} AS recommendation_rate,
  j->>'$.purchaseCountFormatted' AS purchase_count_text,
  {sqltext.as_double("j->>'$.complaint.rate'")} AS complaint_rate,
  j->>'$.complaint.description' AS complaint_description
FROM v
"""


SILVER_REVIEW_STATS_SQL = flat_stats_sql(valid_rows_sql("reviewStats"))

REVIEW_ELEMENTS_SQL = f"""
  SELECT b.commodity_id, b.scraped_at, b.id, b.batch_id, b.source_url, b.http_status, e.pos, e.r,
         {sqltext.href_id("b.j->>'$.self.href'")} AS href_product_id
  FROM (SELECT *, {sqltext.payload()} AS j FROM bronze_raw_responses
        WHERE endpoint = 'reviews' AND raw_response IS NOT NULL) b,
  LATERAL (SELECT generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS r
           FROM (SELECT CASE WHEN json_type(b.j->'$.value') = 'ARRAY'
                             THEN from_json(b.j->'$.value', '["json"]') END AS arr)) e
"""


def _text_list(expr: str) -> str:
    return (f"(CASE WHEN json_type({expr}) = 'ARRAY' THEN "
            f"list_transform(from_json({expr}, '[\"json\"]'), lambda x: x->>'$') END)")


SILVER_REVIEW_SQL = f"""
WITH e AS ({REVIEW_ELEMENTS_SQL})
SELECT commodity_id AS product_id, r->>'$.name' AS author,
  {sqltext.as_double("r->>'$.rating'")} AS rating, r->>'$.description' AS review_text,
  r->>'$.reviewDate' AS review_date,
  {_text_list("r->'$.positives'")} AS pros, {_text_list("r->'$.negatives'")} AS cons,
  {sqltext.as_int("r->>'$.likeCount'")} AS like_count,
  {sqltext.as_bool("r->>'$.isTranslated'")} AS is_translated,
  r->>'$.commodityName' AS product_name
FROM e WHERE http_status = 200
"""

SILVER_FLAT_LAYER_SQL = f"""
SELECT 'silver_product' AS table_name, (SELECT count(*) FROM ({SILVER_PRODUCT_SQL})) AS row_count
UNION ALL SELECT 'silver_review_stats', (SELECT count(*) FROM ({SILVER_REVIEW_STATS_SQL}))
UNION ALL SELECT 'silver_review', (SELECT count(*) FROM ({SILVER_REVIEW_SQL}))
"""

_LATEST_DETAIL = f"""
  SELECT * FROM (
    SELECT {sqltext.as_int("j->>'$.data.id'")} AS product_id, j, scraped_at, id,
           row_number() OVER (PARTITION BY {sqltext.as_int("j->>'$.data.id'")} ORDER BY scraped_at DESC, id DESC) AS rn
    FROM (SELECT *, {sqltext.payload()} AS j FROM bronze_raw_responses
          WHERE endpoint = 'productDetail' AND raw_response IS NOT NULL))
  WHERE rn = 1 AND product_id IS NOT NULL
"""

PRODUCTS_ENRICHED_SQL = f"""
WITH d AS ({_LATEST_DETAIL}),
params AS (
  SELECT d.product_id, g.gpos, p.ppos, p.prm->>'$.name' AS name, p.prm->>'$.values[0].desc' AS value
  FROM d,
  LATERAL (SELECT generate_subscripts(ga, 1) AS gpos, unnest(ga) AS grp
           FROM (SELECT CASE WHEN json_type(d.j->'$.data.parameterGroups') = 'ARRAY'
                             THEN from_json(d.j->'$.data.parameterGroups', '["json"]') END AS ga)) g,
  LATERAL (SELECT generate_subscripts(pa, 1) AS ppos, unnest(pa) AS prm
           FROM (SELECT CASE WHEN json_type(g.grp->'$.params') = 'ARRAY'
                             THEN from_json(g.grp->'$.params', '["json"]') END AS pa)) p
),
firsts AS (
  SELECT product_id, name, arg_min(value, gpos * 1000000 + ppos) AS value
  FROM params WHERE name IS NOT NULL AND value IS NOT NULL GROUP BY product_id, name
),
specs AS (SELECT product_id, map_from_entries(list(struct_pack(k := name, v := value))) AS specs
          FROM firsts GROUP BY product_id)
SELECT d.product_id, j->>'$.data.name' AS name, j->>'$.data.code' AS code,
  j->>'$.data.catalog_number' AS catalog_number,
  {sqltext.as_double("j->>'$.data.gaPrice'")} AS price,
  {sqltext.as_double("j->>'$.data.cpriceNoCurrency'")} AS original_price,
  {sqltext.as_int("j->>'$.data.categoryId'")} AS category_id,
  j->>'$.data.categoryName' AS category, j->>'$.data.gaCategory' AS parent_category,
  {sqltext.as_double("j->>'$.data.rating'")} AS rating,
  {sqltext.as_int("j->>'$.data.ratingCount'")} AS rating_count,
  {sqltext.as_int("j->>'$.data.sales'")} AS sales,
  j->>'$.data.warranty' AS warranty,
  {sqltext.as_bool("j->>'$.data.is_in_stock'")} AS is_in_stock,
  j->>'$.data.avail' AS availability_text, j->>'$.data.spec' AS spec_summary,
  j->>'$.data.eshop' AS eshop, {sqltext.as_int("j->>'$.data.producerId'")} AS producer_id,
  CASE WHEN original_price > 0 THEN (original_price - price) / original_price * 100 END AS discount_pct,
  j->>'$.data.breadcrumb[0].category.name' AS breadcrumb_section,
  j->>'$.data.breadcrumb[1].category.name' AS breadcrumb_category,
  j->>'$.data.breadcrumb[2].category.name' AS breadcrumb_subcategory,
  specs.specs
FROM d LEFT JOIN specs USING (product_id)
"""

SPEC_ROWS_SQL = f"""
WITH d AS ({_LATEST_DETAIL})
SELECT d.product_id, CAST(g.gpos - 1 AS INTEGER) AS group_pos, CAST(p.ppos - 1 AS INTEGER) AS param_pos,
  p.prm->>'$.name' AS param_name, p.prm->>'$.values[0].desc' AS param_value
FROM d,
LATERAL (SELECT generate_subscripts(ga, 1) AS gpos, unnest(ga) AS grp
         FROM (SELECT CASE WHEN json_type(d.j->'$.data.parameterGroups') = 'ARRAY'
                           THEN from_json(d.j->'$.data.parameterGroups', '["json"]') END AS ga)) g,
LATERAL (SELECT generate_subscripts(pa, 1) AS ppos, unnest(pa) AS prm
         FROM (SELECT CASE WHEN json_type(g.grp->'$.params') = 'ARRAY'
                           THEN from_json(g.grp->'$.params', '["json"]') END AS pa)) p
WHERE p.prm->>'$.name' IS NOT NULL AND p.prm->>'$.values[0].desc' IS NOT NULL
"""

REVIEW_STATS_ENRICHED_SQL = f"""
WITH s AS (
  SELECT * FROM (
    SELECT {sqltext.href_id("j->>'$.self.href'")} AS product_id, j,
           row_number() OVER (PARTITION BY {sqltext.href_id("j->>'$.self.href'")} ORDER BY scraped_at DESC, id DESC) AS rn
    FROM (SELECT *, {sqltext.payload()} AS j FROM bronze_raw_responses
          WHERE endpoint = 'reviewStats' AND raw_response IS NOT NULL))
  WHERE rn = 1 AND product_id IS NOT NULL),
stars AS (
  SELECT s.product_id, {sqltext.as_int("x->>'$.value'")} AS star, {sqltext.as_bigint("x->>'$.count'")} AS cnt
  FROM s, LATERAL (SELECT unnest(CASE WHEN json_type(s.j->'$.ratings') = 'ARRAY'
                                      THEN from_json(s.j->'$.ratings', '["json"]') END) AS x)),
star_sums AS (
  SELECT product_id,
    sum(cnt) FILTER (WHERE star = 1) AS stars_1, sum(cnt) FILTER (WHERE star = 2) AS stars_2,
    sum(cnt) FILTER (WHERE star = 3) AS stars_3, sum(cnt) FILTER (WHERE star = 4) AS stars_4,
    sum(cnt) FILTER (WHERE star = 5) AS stars_5
  FROM stars GROUP BY product_id)
SELECT s.product_id, j->>'$.name' AS name,
  {sqltext.as_double("j->>'$.ratingAverage'")} AS avg_rating,
  {sqltext.as_int("j->>'$.ratingCount'")} AS rating_count,
  {sqltext.as_int("j->>'$.reviewCount'")} AS review_count,
  {sqltext.as_double("j->>'$.recommendationRate'")} AS recommendation_rate,
  j->>'$.purchaseCountFormatted' AS purchase_count_text,
  {sqltext.as_bool("j->>'$.showPurchaseCount'")} AS showPurchaseCount,
  {sqltext.as_double("j->>'$.complaint.rate'")} AS complaint_rate,
  j->>'$.complaint.description' AS complaint_description,
  CAST(stars_1 AS BIGINT) AS stars_1, CAST(stars_2 AS BIGINT) AS stars_2, CAST(stars_3 AS BIGINT) AS stars_3,
  CAST(stars_4 AS BIGINT) AS stars_4, CAST(stars_5 AS BIGINT) AS stars_5
FROM s LEFT JOIN star_sums USING (product_id)
"""

REVIEWS_ENRICHED_SQL = f"""
WITH e AS ({REVIEW_ELEMENTS_SQL}),
k AS (
  SELECT href_product_id AS product_id, r, r->>'$.name' AS author, r->>'$.reviewDate' AS review_date, r->>'$.commodityName' AS product_name,
         row_number() OVER (PARTITION BY r->>'$.name', r->>'$.reviewDate', r->>'$.commodityName'
                            ORDER BY scraped_at DESC, id DESC, pos DESC) AS rn
  FROM e)
SELECT product_id, author, {sqltext.as_double("r->>'$.rating'")} AS rating,
  trim(regexp_replace(r->>'$.description', '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' ') AS review_text,
  coalesce(array_to_string(list_filter({_text_list("r->'$.positives'")}, lambda x: x IS NOT NULL), '; '), '') AS pros,
  coalesce(array_to_string(list_filter({_text_list("r->'$.negatives'")}, lambda x: x IS NOT NULL), '; '), '') AS cons,
  review_date, {sqltext.as_int("r->>'$.likeCount'")} AS like_count,
  {sqltext.as_bool("r->>'$.isTranslated'")} AS is_translated, product_name
FROM k WHERE rn = 1
"""

LATEST_VALID_RESPONSES_SQL = """
SELECT id, commodity_id, source_url, endpoint, request_params, http_status, raw_response, scraped_at, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY commodity_id, endpoint ORDER BY scraped_at DESC, id DESC) AS rn
      FROM bronze_raw_responses
      WHERE endpoint IN ('productDetail', 'reviewStats') AND http_status = 200 AND raw_response IS NOT NULL)
WHERE rn = 1
"""

SILVER_ENRICHED_LAYER_SQL = f"""
SELECT 'products_enriched' AS table_name, (SELECT count(*) FROM ({PRODUCTS_ENRICHED_SQL})) AS row_count
UNION ALL SELECT 'review_stats_enriched', (SELECT count(*) FROM ({REVIEW_STATS_ENRICHED_SQL}))
UNION ALL SELECT 'reviews_enriched', (SELECT count(*) FROM ({REVIEWS_ENRICHED_SQL}))
"""
