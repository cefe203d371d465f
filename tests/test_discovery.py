"""Sitemap parsing and queue operations: hand-made documents, a brute-force parser, idempotence."""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vitrina.plans import discovery
from vitrina.sources import schemas, tables
from vitrina.sources.sitemap import BARE_AMPERSAND, sitemap_parse

NS = 'xmlns="http://www.sitemaps.org/schemas/sitemap/0.9"'


def docs_df(spark, docs):
    return spark.createDataFrame([(u, None, x) for u, x in docs], schemas.SITEMAP_DOCS)


def brute_force_locs(xml: str | None):
    """Python's own XML parser after escaping bare ampersands; locs by local element name."""
    if xml is None:
        return None, []
    root = ET.fromstring(re.sub(BARE_AMPERSAND, "&amp;", xml).encode())
    kind = root.tag.split("}")[-1]
    child = {"sitemapindex": "sitemap", "urlset": "url"}.get(kind)
    if child is None:
        return None, []
    locs = []
    for entry in root:
        if entry.tag.split("}")[-1] != child:
            continue
        for leaf in entry:
            if leaf.tag.split("}")[-1] == "loc":
                locs.append(leaf.text or "")
    return kind, locs


def test_bare_ampersand_whitespace_and_other_roots(spark):
    docs = [
        ("s1", f'<?xml version="1.0"?><urlset {NS}><url><loc>u?a=1&b=2</loc></url><url><loc>\n  v&amp;w \n</loc></url></urlset>'),
        ("s2", "<rss><channel><item><link>x</link></item></channel></rss>"),
        ("s3", "<urlset><url><loc>p</loc></url><url><loc>p</loc></url></urlset>"),
        ("s4", None),
    ]
    got = sorted(tuple(r) for r in sitemap_parse(docs_df(spark, docs)).collect())
    assert got == [("s1", "urlset", 0, "u?a=1&b=2"), ("s1", "urlset", 1, "\n  v&w \n"),
                   ("s3", "urlset", 0, "p"), ("s3", "urlset", 1, "p")]


def test_resolve_uses_first_loc_only(spark):
    docs = [
        ("idx", f"<sitemapindex {NS}><sitemap><loc>a.xml</loc></sitemap><sitemap><loc>gone.xml</loc></sitemap></sitemapindex>"),
        ("a.xml", "<urlset><url><loc>p1</loc></url><url><loc>p2</loc></url></urlset>"),
        ("mixed", "<urlset><url><loc>page</loc></url><url><loc>other.xml</loc></url></urlset>"),
    ]
    got = sorted(r.url for r in discovery.sitemap_resolve(docs_df(spark, docs)).collect())
    assert got == ["other.xml", "p1", "p2", "page"]


def test_stored_sitemaps_match_brute_force(spark, sf001):
    docs = tables.sitemap_docs(spark, sf001)
    expected = []
    for row in docs.collect():
        kind, locs = brute_force_locs(row.xml)
        expected += [(row.sitemap_url, kind, i, loc) for i, loc in enumerate(locs)]
    got = [tuple(r) for r in discovery.sitemap_locs(docs).collect()]
    assert sorted(got) == sorted(expected) and len(got) > 0


def test_discover_urls_is_idempotent(spark, sf001):
    docs, queue = tables.sitemap_docs(spark, sf001), tables.url_queue(spark, sf001)
    once = discovery.write_queue_snapshot(spark, discovery.discover_urls(docs, queue))
    twice = discovery.discover_urls(docs, once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    old = {r.url: tuple(r) for r in queue.collect()}
    for r in once.collect():
        if r.url in old and old[r.url][3] is not None:
            assert tuple(r) == old[r.url]
        elif r.url not in old:
            assert r.processed is False and r.created_at == discovery.DISCOVERY_RUN_AT
    assert once.select("url").distinct().count() == once.count()


def test_queue_backfill_and_mark_processed(spark):
    queue = spark.createDataFrame([
        ("x-d9.htm", True, None, 7), ("a-d12.htm?dq=34", False, None, None), ("b?dq=34", None, None, None),
        ("c-D5.HTM", False, None, None),
    ], schemas.URL_QUEUE)
    filled = {r.url: r.commodity_id for r in discovery.queue_backfill_ids(queue).collect()}
    assert filled == {"x-d9.htm": 7, "a-d12.htm?dq=34": 12, "b?dq=34": 34, "c-D5.HTM": None}
    done = spark.createDataFrame([("b?dq=34",), ("b?dq=34",), ("unknown",)], "source_url string")
    marked = discovery.queue_mark_processed(queue, done)
    again = discovery.queue_mark_processed(marked, done)
    flags = {r.url: r.processed for r in again.collect()}
    assert flags == {"x-d9.htm": True, "a-d12.htm?dq=34": False, "b?dq=34": True, "c-D5.HTM": False}
    assert again.count() == 4


def test_ready_batch_limit_and_order(spark):
    rows = [(f"u{i:03d}", False, None, i) for i in range(30)] + [("n", None, None, 1), ("p", True, None, 2)]
    queue = spark.createDataFrame(rows, schemas.URL_QUEUE)
    got = [r.url for r in discovery.queue_ready_batch(queue, limit=5).orderBy("url").collect()]
    assert got == ["u000", "u001", "u002", "u003", "u004"]
    sched = discovery.queue_drain_schedule(queue, run_size=7).where(F.col("url") == "u014").first()
    assert (sched.position, sched.run) == (15, 3)


def brute_force_pages(docs):
    """Page URLs by the resolution rule, in plain Python over brute-force parsed documents."""
    parsed = {d.sitemap_url: brute_force_locs(d.xml)[1] for d in docs}
    listed = {loc for locs in parsed.values() for loc in locs}
    pages = []
    for url, locs in parsed.items():
        if url in listed or not locs:
            continue
        if locs[0].endswith(".xml"):
            for child in locs:
                pages += parsed.get(child, [])
        else:
            pages += locs
    return pages


def brute_force_url_id(url: str):
    for pattern in (r"-d([0-9]+)\.htm", r"dq=([0-9]+)"):
        m = re.search(pattern, url)
        if m:
            n = int(m.group(1))
            return n if n <= 2147483647 else None
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resolve_diff_and_discover_match_brute_force(spark, folder, sf001):
    data_dir = f"{os.path.dirname(sf001)}/{folder}"
    docs = tables.sitemap_docs(spark, data_dir)
    queue = tables.url_queue(spark, data_dir)
    pages = brute_force_pages(docs.collect())
    assert sorted(r.url for r in discovery.sitemap_resolve(docs).collect()) == sorted(pages)

    queued = {r.url: r for r in queue.collect()}
    listed = set(pages)
    want_diff = {(u, "new", None) for u in listed - set(queued)}
    want_diff |= {(u, "unlisted", queued[u].commodity_id) for u in set(queued) - listed}
    got_diff = {tuple(r) for r in discovery.sitemap_queue_diff(docs, queue).collect()}
    assert got_diff == want_diff

    want = {u: (r.processed, r.created_at, r.commodity_id) for u, r in queued.items()}
    for u in listed - set(queued):
        want[u] = (False, discovery.DISCOVERY_RUN_AT, None)
    want = {u: (p, c, i if i is not None else brute_force_url_id(u)) for u, (p, c, i) in want.items()}
    got = {r.url: (r.processed, r.created_at, r.commodity_id) for r in discovery.discover_urls(docs, queue).collect()}
    assert got == want


def test_canonical_urls_merge_variants(spark):
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    queue = spark.createDataFrame([
        ("https://h/b-d12.htm", None, t2, 12), (" https://h/a-d12.htm?ref=x\n", False, t1, 12),
        ("https://h/A-d13.htm", None, None, 12), ("https://h/item.htm?dq=12", True, None, 12),
        ("https://h/item.htm?x=1&dq=5", None, None, 5), ("https://h/item.htm?u=-d5.htm&dq=5", None, t2, 5),
        (" https://h/c/ ", None, t1, None), ("https://h/d/", True, None, None),
    ], "url string, processed boolean, created_at timestamp_ntz, commodity_id int")
    assert {tuple(r) for r in discovery.canonical_urls(queue).collect()} == {
        ("https://h/a-d12.htm", True, t1, 12, 4), ("https://h/item.htm?u=-d5.htm&dq=5", None, t2, 5, 2),
        (" https://h/c/ ", None, t1, None, 1), ("https://h/d/", True, None, None, 1)}


def test_canonical_queue_keeps_every_url_counted(spark, sf0001):
    merged = discovery.queue_url_canonical_job(spark, sf0001)
    found = discovery.discover_urls_job(spark, sf0001)
    assert merged.agg({"variants": "sum"}).first()[0] == found.count()
    ids = merged.where("commodity_id IS NOT NULL")
    assert ids.count() == found.where("commodity_id IS NOT NULL").select("commodity_id").distinct().count()
