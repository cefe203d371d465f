"""Sitemap documents → one row per ``loc`` entry.

Shop sitemaps are not always well-formed: URLs hold a bare ``&``, which makes XML parsers reject the
whole document. Each bare ampersand (one that does not start an entity reference) is escaped to
``&amp;`` first; ``from_xml`` then decodes entities, so ``&amp;`` and a bare ``&`` both read as ``&``.
White space around a ``loc`` text is kept as written.

The root element decides the kind: ``sitemapindex`` lists child sitemaps under ``sitemap/loc``,
``urlset`` lists pages under ``url/loc``; any other root (such as an ``rss`` feed) gives no rows.
Elements are matched by local name, so documents with or without the sitemap namespace both work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An ampersand that does not begin an entity or character reference.
BARE_AMPERSAND = r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"
# Name of the first element (after the XML declaration, comments and doctype), without prefix.
ROOT_ELEMENT = r"<(?:[A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*)"

LOC_SCHEMA = "url array<struct<loc: array<string>>>, sitemap array<struct<loc: array<string>>>"
COMMENT = r"(?s)<!--.*?-->"
# CDATA text is taken as written: the document is cut before each start mark and after each end mark.
CDATA = "<![CDATA["
CDATA_EDGES = r"(?=<!\[CDATA\[)|(?<=\]\]>)"
KINDS = ("sitemapindex", "urlset")


def escape_bare_ampersands(xml: Column) -> Column:
    """``xml`` with each bare ampersand outside CDATA sections as ``&amp;``; reads the text a fixed number of times."""
    def escaped(text: Column) -> Column:
        return F.regexp_replace(text, BARE_AMPERSAND, "&amp;")

    parts = F.transform(F.split(xml, CDATA_EDGES), lambda part: F.when(part.startswith(CDATA), part).otherwise(escaped(part)))
    return F.when(F.contains(xml, F.lit(CDATA)), F.array_join(parts, "")).otherwise(escaped(xml))


def root_kind(xml: Column) -> Column:
    """``sitemapindex``, ``urlset`` or NULL for other roots."""
    root = F.regexp_extract(F.regexp_replace(xml, COMMENT, ""), ROOT_ELEMENT, 1)
    return F.when(root.isin(*KINDS), root)


def document_locs(xml: Column, kind: Column) -> Column:
    """Array of the document's loc texts in document order (entries without a loc are skipped)."""
    parsed = F.from_xml(escape_bare_ampersands(xml), LOC_SCHEMA, {"ignoreSurroundingSpaces": "false", "ignoreNamespace": "true"})
    entries = F.when(kind == "sitemapindex", parsed.getField("sitemap")).when(
        kind == "urlset", parsed.getField("url")
    )
    locs = F.transform(entries, lambda e: F.coalesce(e.getField("loc"), F.array().cast("array<string>")))
    return F.filter(F.flatten(locs), lambda loc: loc.isNotNull())


def sitemap_parse(docs: DataFrame) -> DataFrame:
    """One row per loc of each document: ``sitemap_url, kind, pos, loc`` (pos is 0-based)."""
    kind = root_kind(F.col("xml"))
    with_locs = docs.select("sitemap_url", kind.alias("kind"), F.col("xml")).where(F.col("kind").isNotNull())
    return with_locs.select(
        "sitemap_url",
        "kind",
        F.posexplode(document_locs(F.col("xml"), F.col("kind"))).alias("pos", "loc"),
    ).select("sitemap_url", "kind", F.col("pos").cast("int").alias("pos"), "loc")
