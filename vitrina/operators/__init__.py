"""Reusable DataFrame operators."""

from vitrina.operators.basic import (
    array_unnest,
    bronze_valid,
    bronze_with_payload,
    left_enrich,
    priced_products,
    require_present,
    struct_flatten,
    typed,
    typed_project,
)
from vitrina.operators.dedup import earliest_by_key, latest_by_key
from vitrina.operators.graph import connected_components
from vitrina.operators.nested import spec_entries, spec_map, star_counts
from vitrina.operators.ranking import top_k, top_k_per_group, with_global_position
from vitrina.operators.stats import (
    box_stats,
    corr_matrix,
    histogram,
    null_summary,
    preview,
    table_profile,
    top_values,
    value_summary,
)

__all__ = [
    "array_unnest", "box_stats", "bronze_valid", "bronze_with_payload", "connected_components",
    "corr_matrix", "earliest_by_key", "histogram", "latest_by_key", "left_enrich", "null_summary",
    "preview", "priced_products", "require_present", "spec_entries", "spec_map", "star_counts",
    "struct_flatten", "table_profile", "top_k", "top_k_per_group", "top_values", "typed",
    "typed_project", "value_summary", "with_global_position",
]
