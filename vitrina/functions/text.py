"""String column helpers: ids from URLs, text cleaning, list joining and token extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the shop's URLs and API links.
PRODUCT_URL_ID = r"-d([0-9]+)\.htm"
PRODUCT_QUERY_ID = r"dq=([0-9]+)"
HREF_COMMODITY_ID = r"commodities/(\d+)/"
COMMODITIES_NUMBER = r"commodities/(\d+)"

# Request tracking tokens in the shop's home page.
UCIK_TOKEN = r"ucik=(u_[a-z0-9_]+)"
PGRIK_TOKEN = r"pgrik=(p_[a-z0-9_]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_capture(text: Column | str, pattern: str) -> Column:
    """First capture group of ``pattern`` in ``text``; NULL when there is no match or no text."""
    t = _col(text)
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 1))


def url_product_id(url: Column | str) -> Column:
    """Product id from a product URL: ``-d<id>.htm`` first, else ``dq=<id>``; NULL if absent or above int."""
    u = _col(url)
    return F.coalesce(first_capture(u, PRODUCT_URL_ID), first_capture(u, PRODUCT_QUERY_ID)).try_cast("int")


def href_product_id(href: Column | str) -> Column:
    """Product id from an API link ``…/commodities/<id>/…``; the slash after the id is required."""
    return first_capture(href, HREF_COMMODITY_ID).try_cast("int")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse runs of space, tab, CR, LF, FF and VT to one space and trim; NULL stays NULL.

    A no-break space is not white space here and is kept.
    """
    return F.trim(F.regexp_replace(_col(text), r"[ \t\n\r\f\x0B]+", " "))


def join_list(items: Column | str, sep: str = "; ") -> Column:
    """Join the non-NULL items of an array; a NULL or empty array gives the empty string."""
    return F.concat_ws(sep, _col(items))


def token_or_empty(text: Column | str, pattern: str) -> Column:
    """First capture of ``pattern`` or ``''`` when absent (also for NULL text)."""
    return F.coalesce(F.regexp_extract(_col(text), pattern, 1), F.lit(""))
