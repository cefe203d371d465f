"""Runs of equal rows against a plain loop, and product versions against their reference SQL."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from compare import assert_same, duck

from vitrina.operators.runs import value_runs
from vitrina.plans import history


def test_runs_match_a_loop_when_keys_span_partitions(spark):
    draw = random.Random(3)
    # One key holds most rows; some of its runs are longer than a partition.
    rows = [(1 if n % 5 else n % 7, n // 3, n, *draw.choice([(None, "x"), ("a", None), ("a", "x")]))
            if n % 400 > 250 else (1, n // 3, n, "same", None) for n in range(2000)]
    df = spark.createDataFrame(rows, "k int, t int, i int, a string, b string").repartition(5)
    want = []
    for key in sorted({r[0] for r in rows}):
        runs = [(v, list(own)) for v, own in groupby(sorted((r for r in rows if r[0] == key), key=lambda r: r[1:3]), key=lambda r: r[3:])]
        for n, (v, own) in enumerate(runs):
            want.append((key, n + 1, *v, own[0][1], runs[n + 1][1][0][1] if n + 1 < len(runs) else None, len(own)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = sorted(map(tuple, value_runs(df, "k", "t", "i", ["a", "b"]).collect()), key=lambda r: r[:2])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_versions(spark, request, folder):
    data = request.getfixturevalue(folder)
    versions = history.product_versions_job(spark, data).cache()
    assert_same(versions, duck(data), history.PRODUCT_VERSIONS_SQL)
    current = history.versions_at(versions, "2100-01-01 00:00:00")
    assert current.count() == versions.where("is_current").count() == versions.select("commodity_id").distinct().count()
    assert versions.where("valid_to < valid_from").count() == 0
