"""Declared schemas of the input tables and of the three JSON payloads.

Payload leaves are all declared as strings: the JSON parser then keeps a number, a boolean or a text
form of either as text (``12``, ``"12"`` and ``true`` all arrive as strings), and the typed projection
casts afterwards with ``try_cast``. Declaring ``int`` leaves instead would turn ``"12"`` into NULL.
Only the fields the jobs read are declared, so the parser skips the rest of each payload.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


BREADCRUMB = T.ArrayType(
    T.StructType([T.StructField("category", T.StructType([T.StructField("name", S)]))])
)

PARAMETER_GROUPS = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", S),
            T.StructField(
                "params",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("name", S),
                            T.StructField("values", T.ArrayType(T.StructType([T.StructField("desc", S)]))),
                        ]
                    )
                ),
            ),
        ]
    )
)

PRODUCT_DATA_FIELDS = (
    "id", "name", "code", "catalog_number", "gaPrice", "cpriceNoCurrency", "categoryId",
    "categoryName", "gaCategory", "rating", "ratingCount", "sales", "warranty", "is_in_stock",
    "avail", "spec", "eshop", "producerId",
)

PRODUCT_DETAIL = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [T.StructField(n, S) for n in PRODUCT_DATA_FIELDS]
                + [T.StructField("breadcrumb", BREADCRUMB), T.StructField("parameterGroups", PARAMETER_GROUPS)]
            ),
        )
    ]
)

STAR_COUNT = _struct("value", "count")

REVIEW_STATS = T.StructType(
    [
        T.StructField("self", _struct("href")),
        T.StructField("name", S),
        T.StructField("ratingAverage", S),
        T.StructField("ratingCount", S),
        T.StructField("reviewCount", S),
        T.StructField("recommendationRate", S),
        T.StructField("purchaseCountFormatted", S),
        T.StructField("showPurchaseCount", S),
        T.StructField("ratings", T.ArrayType(STAR_COUNT)),
        T.StructField("complaint", _struct("rate", "description")),
    ]
)

REVIEW_ITEM = T.StructType(
    [
        T.StructField("name", S),
        T.StructField("rating", S),
        T.StructField("description", S),
        T.StructField("reviewDate", S),
        T.StructField("positives", T.ArrayType(S)),
        T.StructField("negatives", T.ArrayType(S)),
        T.StructField("likeCount", S),
        T.StructField("isTranslated", S),
        T.StructField("commodityName", S),
    ]
)



def _reviews_page(item: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("self", _struct("href")),
            T.StructField("paging", _struct("size", "limit", "offset")),
            T.StructField("value", T.ArrayType(item)),
        ]
    )


# Review pages with each review as text, for counting, and with parsed reviews.
REVIEWS_PAGE = _reviews_page(S)
PARSED_REVIEWS_PAGE = _reviews_page(REVIEW_ITEM)

# Input tables, as stored.
URL_QUEUE = "url string, processed boolean, created_at timestamp_ntz, commodity_id int"

BRONZE = (
    "id bigint, commodity_id int, source_url string, endpoint string, request_params string, "
    "http_status int, raw_response string, scraped_at timestamp, batch_id string"
)

CAPTURED_RESPONSES = (
    "commodity_id int, source_url string, endpoint string, request_params string, "
    "http_status int, body string, captured_at timestamp"
)

SITEMAP_DOCS = "sitemap_url string, fetched_at timestamp, xml string"

HOME_PAGES = "session_id string, page_url string, fetched_at timestamp, http_status int, html string"

GOLD = (
    "product_id int, price decimal(18,4), name string, breadcrumb_section string, "
    "breadcrumb_category string, breadcrumb_subcategory string, producer_id int, eshop string, "
    "sales int, warranty string, spec_summary string, rating double, in_stock boolean, "
    "review_count int, avg_rating double, recommendation_rate double, complaint_rate double"
)

BRONZE_COLUMNS = [
    "id", "commodity_id", "source_url", "endpoint", "request_params", "http_status",
    "raw_response", "scraped_at", "batch_id",
]
CAPTURE_COLUMNS = [
    "commodity_id", "source_url", "endpoint", "request_params", "http_status", "body", "captured_at",
]
QUEUE_COLUMNS = ["url", "processed", "created_at", "commodity_id"]
