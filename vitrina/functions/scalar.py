"""Scalar column helpers: breadcrumb levels, discounts, rating buckets and batch stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_STAMP_FORMAT = "yyyyMMdd'T'HHmmss'Z'"
BATCH_STAMP_PATTERN = r"^[0-9]{8}T[0-9]{6}Z$"

# Right-closed product-rating buckets of the price box plot, as (label, low, high).
RATING_BUCKETS = [
    ("(0, 2]", 0.0, 2.0),
    ("(2, 3]", 2.0, 3.0),
    ("(3, 4]", 3.0, 4.0),
    ("(4, 4.5]", 4.0, 4.5),
    ("(4.5, 5]", 4.5, 5.0),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def breadcrumb_level(breadcrumb: Column | str, level: int) -> Column:
    """``category.name`` of breadcrumb entry ``level`` (0-based); NULL past the end."""
    return F.get(_col(breadcrumb), level).getField("category").getField("name")


def breadcrumb_levels(breadcrumb: Column | str) -> list[Column]:
    """Section, category and subcategory columns of a breadcrumb array."""
    names = ["breadcrumb_section", "breadcrumb_category", "breadcrumb_subcategory"]
    return [breadcrumb_level(breadcrumb, i).alias(n) for i, n in enumerate(names)]


def discount_pct(original: Column | str, price: Column | str) -> Column:
    """``(original - price) / original * 100`` when ``original > 0``, else NULL; not rounded."""
    o, p = _col(original), _col(price)
    return F.when(o > 0, (o - p) / o * 100.0)


def rating_bucket(rating: Column | str) -> Column:
    """Label of the right-closed rating bucket; NULL for 0 or less, above 5, or NULL ratings."""
    r = _col(rating)
    expr = None
    for label, lo, hi in RATING_BUCKETS:
        cond = (r > lo) & (r <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def batch_stamp(ts: Column | str) -> Column:
    """UTC run stamp such as ``20260309T143022Z`` of a timestamp, whatever the session time zone."""
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(utc_wall, BATCH_STAMP_FORMAT)


def batch_start(batch_id: Column | str) -> Column:
    """The UTC instant a ``yyyyMMdd'T'HHmmss'Z'`` batch id names; NULL for other texts."""
    b = _col(batch_id)

    def part(start: int, length: int) -> Column:
        return F.substring(b, start, length).cast("int")

    ts = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(b.rlike(BATCH_STAMP_PATTERN), ts)
