"""Sources and sinks: stored tables, declared schemas, sitemap documents, files and named tables."""

from vitrina.sources.files import (
    add_column_if_missing,
    csv_export,
    csv_scan,
    json_scan,
    path_overwrite,
    replace_partitions,
    table_ensure,
    table_replace,
)
from vitrina.sources.sitemap import sitemap_parse
from vitrina.sources.tables import read_table

__all__ = [
    "add_column_if_missing", "csv_export", "csv_scan", "json_scan", "path_overwrite",
    "read_table", "replace_partitions", "sitemap_parse", "table_ensure", "table_replace",
]
