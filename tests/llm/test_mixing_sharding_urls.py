"""Mixing, sharding and URL rules on small made rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrina.llm import mixing, sharding, url_filter


def filled(sizes: list[int], weights: list[int]) -> list[float]:
    """Targets by repeated sharing: cap what is over three times its size, share the rest again."""
    done: dict[int, float] = {}
    while True:
        rest, open_ = sum(sizes) - sum(done.values()), [i for i in range(len(sizes)) if i not in done]
        share = {i: rest * weights[i] / sum(weights[j] for j in open_) for i in open_}
        over = {i: 3.0 * sizes[i] for i in open_ if share[i] > 3 * sizes[i]}
        if not over:
            return [done.get(i, share.get(i, 0.0)) for i in range(len(sizes))]
        done |= over


def test_targets_match_repeated_sharing(spark):
    sizes = [500, 3, 40, 900, 0, 77, 1]
    rows = [(f"s{i}" if i < 6 else None, n) for i, n in enumerate(sizes)]
    found = mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).orderBy("source_no").collect()
    assert [r["source_size"] for r in found] == sizes
    assert [r["target"] for r in found] == pytest.approx(filled(sizes, [1, 2, 3, 1, 2, 3, 1]))


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (i % 7 + 1), None if i % 50 == 0 else "big" if i % 3 else f"s{i % 5}", 0) for i in range(3000)]
    docs = spark.createDataFrame([*rows, rows[3], (None, None, "big", 0), (-1, " ", "empty", 0)], "doc_id long, text string, source string, size int")
    counts = []
    for _ in range(2):
        sized, plan = mixing.mix(docs)
        taken = mixing.with_source(sized, plan).withColumn("taken", F.col("size") * mixing.times_taken(F.col("ticket"), F.col("cuts")))
        assert taken.count() == len(rows) + 3 and taken.where("taken > 3 * size").count() == 0
        for row in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
            assert abs(row["taken"] - row["target"]) <= 14, row
        counts.append(Counter((r["doc_id"], r["taken"]) for r in taken.collect()))
    assert counts[0] == counts[1]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == sum(taken_words * n for (_, taken_words), n in counts[0].items())
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_shards_own_equal_shares_and_few_slots_move():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.25 * 1009
    for shards, size in ((["a", "a"], 7), ([], 7), (["a"], 8)):
        with pytest.raises(ValueError):
            sharding.fill_table(shards, size)


def test_placement_keeps_rows_and_spreads_null_keys(spark):
    rows = [(i % 40 if i % 4 else None, i, "x") for i in range(400)]
    df = spark.createDataFrame(rows, "key int, n int, shard string")
    placed = sharding.place(df, "key", ["a", "b", "c"], 101)
    found = placed.collect()
    owner = sharding.fill_table(["a", "b", "c"], 101)
    assert placed.columns == ["key", "n", "slot", "shard"] and sorted(r["n"] for r in found) == list(range(400))
    assert all("abc"[owner[r["slot"]]] == r["shard"] for r in found)
    assert len({r["shard"] for r in found if r["key"] is None}) == 3
    assert all(len({r["shard"] for r in found if r["key"] == k}) == 1 for k in range(40) if k % 4)
    assert sharding.place(df.limit(0), "key", ["a"], 101).count() == 0


def test_automaton_matches_like_single_globs():
    globs = ["*.net/**", "a*b", "**", "", "*", "/x/*/y", "ab**ba", "long-" * 30 + "*"]
    texts = ["", "/", "ab", "a/b", "axxb", "x.net/", "x.net", "a/x.net/q", "/x/1/y", "/x/1/2/y", "abba", "aba", "ab/ba", "long-" * 30 + "é"]
    fits = url_filter.Automaton(globs).matches([t.encode() for t in texts])
    for text, row in zip(texts, fits):
        for glob, fit in zip(globs, row):
            pattern = "".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.split(r"(\*\*|\*)", glob))
            assert fit == bool(re.fullmatch(pattern, text, re.S)), (glob, text)
    assert url_filter.Automaton(globs).matches([]).shape == (0, len(globs))


def test_longest_site_rule_wins(spark):
    rules = [url_filter.site_rule("block", "net/"), url_filter.site_rule("allow", "example.net/en/")]
    spam = [url_filter.Rule("spam", "block", "*spam*/**")]
    cases = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://x.org/a.example.net/en/": ("x.org", "/a.example.net/en/", None, "allow"),
        "https://net?q": ("net", "", None, "allow"),
        "http://spam.org/": ("spam.org", "/", None, "block"),
        "no scheme.net/": ("", "", None, "allow"),
        "http://h/" + "p" * 20_000 + "#f": ("h", "/" + "p" * 20_000, None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(df, "url", rules, spam).collect()}
    assert found == cases


def test_spam_hosts_are_blocked_with_and_without_a_path(spark):
    from vitrina.llm.queries import SITE_RULES, SPAM_RULES

    urls = {"https://casino.example.com": "block", "https://casino.example.com?x=1": "block", "https://casino.example.com/": "block",
            "https://casino.example.com/a/b": "block", "https://example.com/casino": "allow", "https://example.com": "allow"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r["url"]: r["verdict"] for r in url_filter.judge_urls(rows, "url", SITE_RULES, SPAM_RULES).collect()} == urls
