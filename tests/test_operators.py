"""Operators against hand-made rows and brute-force Python versions."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitrina.operators import (
    box_stats,
    connected_components,
    corr_matrix,
    graph,
    histogram,
    latest_by_key,
    spec_map,
    star_counts,
    top_k_per_group,
    value_summary,
    with_global_position,
)
from vitrina.operators import basic
from vitrina.plans.catalog import price_change_events
from vitrina.sources import schemas


def values_df(spark, values, group="g"):
    return spark.createDataFrame([(group, float(v) if v is not None else None) for v in values], "g string, v double")


def test_quantiles_interpolate_like_pandas(spark):
    row = value_summary(values_df(spark, [1, 2, 3, 10, None]), [], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).first()
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 4.75)
    assert abs(row.std - 4.0825) < 1e-4 and row.n == 4 and row.min == 1 and row.max == 10


def test_quantiles_match_numpy_on_random_groups(spark):
    rnd = random.Random(3)
    rows = [(f"g{rnd.randint(0, 4)}", float(rnd.choice([rnd.randint(0, 30), rnd.random() * 100]))) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in value_summary(df, ["g"], "v", {"q10": 0.1, "q50": 0.5, "q90": 0.9}).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, vals in pdf.groupby("g").v:
        for name, p in [("q10", 0.1), ("q50", 0.5), ("q90", 0.9)]:
            assert abs(getattr(got[g], name) - np.quantile(vals, p)) < 1e-9
        assert abs(got[g].std - vals.std(ddof=1)) < 1e-9 and abs(got[g].mean - vals.mean()) < 1e-9


def test_histogram_edges_and_empty_bins(spark):
    rows = histogram(values_df(spark, [100, 200, 300, 400, 20000, None]), "v", 50).orderBy("bin").collect()
    assert len(rows) == 50 and rows[0].n == 4 and rows[-1].n == 1 and sum(r.n for r in rows[1:-1]) == 0
    single = histogram(values_df(spark, [7, 7]), "v", 50).orderBy("bin").collect()
    assert single[0].lo == 6.5 and single[-1].hi == 7.5 and sum(r.n for r in single) == 2


def test_corr_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (5.0, 8.0, 5.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in corr_matrix(df, ["a", "b", "c"]).collect()}
    assert abs(got[("a", "b")] - 0.933257) < 1e-6 and got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0
    assert len(got) == 9


def test_box_stats(spark):
    row = box_stats(values_df(spark, [100, 200, 300, 400, 20000]), "g", "v").first()
    assert (row.q1, row.median, row.q3, row.whisker_lo, row.whisker_hi, row.outliers) == (200, 300, 400, 100, 400, 1)


def test_spec_map_first_name_wins_and_null_when_empty(spark):
    groups_type = schemas.PARAMETER_GROUPS.simpleString()
    rows = [
        ([{"name": "g1", "params": [{"name": "Size", "values": [{"desc": "1"}]}, {"name": "Empty", "values": []}]},
          {"name": "g2", "params": [{"name": "Size", "values": [{"desc": "2"}]}]}, {"name": "g3", "params": None}],),
        ([{"name": "g", "params": [{"name": None, "values": [{"desc": "x"}]}]}],),
        (None,),
    ]
    df = spark.createDataFrame(rows, f"pg {groups_type}")
    got = [r[0] for r in df.select(spec_map(F.col("pg"))).collect()]
    assert got == [{"Size": "1"}, None, None]


def test_star_counts(spark):
    df = spark.createDataFrame([([("1", "3"), ("1", "4"), ("9", "5"), ("2", None)],)], "r array<struct<value: string, count: string>>")
    assert tuple(df.select(*star_counts(F.col("r"))).first()) == (7, None, None, None, None)


def test_latest_by_key_keeps_greatest_order(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (2, 5, "c"), (None, 1, "d"), (None, 2, "e")], "k int, t int, v string")
    got = sorted((r.k or -1, r.v) for r in latest_by_key(df, ["k"], ["t"]).collect())
    assert got == [(-1, "e"), (1, "b"), (2, "c")]


def test_top_k_per_group_with_hot_group(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(2)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(8)
    got = top_k_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    assert sorted((r.g, r.rank, r.v) for r in got) == [("cold", 1, 1), ("cold", 2, 0), ("hot", 1, 2999), ("hot", 2, 2998), ("hot", 3, 2997)]


def test_global_position_matches_sorted_order(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 20), f"u{i:04d}") for i in range(700)]
    df = spark.createDataFrame(rows, "t int, u string").repartition(7)
    got = {r.u: r.position for r in with_global_position(df, [F.col("t"), F.col("u")]).collect()}
    expected = {u: i + 1 for i, (t, u) in enumerate(sorted(rows))}
    assert got == expected


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    links = [(rnd.randint(0, 60), f"r{rnd.randint(0, 80)}") for _ in range(150)]
    links += [(100 + i, f"chain{i}") for i in range(10)] + [(101 + i, f"chain{i}") for i in range(10)]
    df = spark.createDataFrame(links, "node int, link string")
    got = {r.node: r.component for r in connected_components(df, "node", "link").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for n, lk in links:
        find(n)
        if lk in by_link:
            a, b = find(n), find(by_link[lk])
            parent[max(a, b)] = min(a, b)
        else:
            by_link[lk] = n
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(ms) for ms in members.values() for n in ms}
    assert got == expected


def test_price_change_events_cross_bucket_boundaries(spark):
    import datetime as dt

    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    prices = [100, 100, 110, 110, 90, 95]
    rows = []
    for i, p in enumerate(prices):
        payload = '{"data":{"gaPrice":%s}}' % p
        rows.append((i, 7, "u", "productDetail", "{}", 200, payload, base + dt.timedelta(minutes=50 * i), "b"))
    bronze = spark.createDataFrame(rows, schemas.BRONZE)
    got = [(r.id, float(r.previous_price), float(r.price)) for r in price_change_events(bronze).orderBy("id").collect()]
    assert got == [(2, 100.0, 110.0), (4, 110.0, 90.0), (5, 90.0, 95.0)]


def test_quantiles_exact_for_a_hot_group(spark):
    rnd = random.Random(9)
    rows = [("hot", round(rnd.random() * 1000, 2)) for _ in range(20000)] + [("cold", 1.0), ("cold", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r.g: r for r in value_summary(df, ["g"], "v", {"q01": 0.01, "q50": 0.5, "q99": 0.99}).collect()}
    hot = np.array([v for g, v in rows if g == "hot"])
    for name, p in [("q01", 0.01), ("q50", 0.5), ("q99", 0.99)]:
        assert abs(getattr(got["hot"], name) - np.quantile(hot, p)) < 1e-9
    assert got["cold"].q50 == 2.0 and got["hot"].n == 20000


def test_quantiles_keep_null_groups(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, v double")
    got = {r.g: (r.n, r.median) for r in value_summary(df, ["g"], "v", {"median": 0.5}).collect()}
    assert got == {None: (2, 2.0), "a": (1, 5.0)}


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chains_need_few_rounds(spark, monkeypatch, shuffled):
    names = list(range(1000))
    if shuffled:
        random.Random(2).shuffle(names)
    rounds, usual = [], graph.smaller_labels
    monkeypatch.setattr(graph, "smaller_labels", lambda *frames: rounds.append(1) or usual(*frames))
    links = [(names[i + k], i) for i in range(999) for k in (0, 1)] + [(5000, None), (6000, 7)]
    found = connected_components(spark.createDataFrame([*links, (7000, 7000)], "node int, link int"), "node", "link")
    assert {(r["node"], r["component"]) for r in found.collect()} == {(n, 0) for n in [*names, 6000]} | {(7000, 7000)}
    assert len(rounds) <= 12


def test_keys_repeated_on_both_sides_are_joined_in_parts(spark):
    left = spark.range(1000).selectExpr("CASE WHEN id < 900 THEN 1 WHEN id < 990 THEN id END AS k", "id % 7 AS a")
    right = spark.range(60).selectExpr("IF(id < 50, 1, 900 + id) AS k", "id AS b")
    pairs = basic.left_enrich_repeated(left, right, "k", rows=50)
    assert sorted(map(tuple, pairs.collect()), key=str) == sorted(map(tuple, basic.left_enrich(left, right, "k").collect()), key=str)
    assert pairs.where("k = 1").select(F.spark_partition_id()).distinct().count() > 3
