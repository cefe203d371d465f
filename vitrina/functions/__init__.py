"""Column helpers built from Spark's own expressions (no Python evaluation)."""

from vitrina.functions.json import (
    canonical_json,
    is_json_object,
    is_single_json,
    json_encode,
    json_items,
    json_path,
    object_array,
    parse_payload,
    strip_body,
)
from vitrina.functions.scalar import (
    batch_stamp,
    batch_start,
    breadcrumb_level,
    breadcrumb_levels,
    discount_pct,
    rating_bucket,
)
from vitrina.functions.text import (
    first_capture,
    href_product_id,
    join_list,
    normalize_whitespace,
    token_or_empty,
    url_product_id,
)

__all__ = [
    "batch_stamp", "batch_start", "breadcrumb_level", "breadcrumb_levels", "canonical_json",
    "discount_pct", "first_capture", "href_product_id", "is_json_object", "is_single_json",
    "join_list", "json_encode", "json_items", "json_path", "normalize_whitespace", "object_array", "parse_payload",
    "rating_bucket", "strip_body", "token_or_empty", "url_product_id",
]
