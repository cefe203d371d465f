"""Properties over generated rows: idempotence, invariance under repartitioning, totals."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrina.operators import histogram, latest_by_key, value_summary
from vitrina.plans import discovery
from vitrina.sources import schemas

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(0, 5))
rows_strategy = st.lists(st.tuples(keys, st.integers(0, 50), st.integers(0, 10**6)), min_size=1, max_size=40,
                         unique_by=lambda r: r[2])
values_strategy = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60)
urls = st.sampled_from(["a-d1.htm", "b?dq=2", "c-d3.htm?dq=4", "cat/c1/", "e-D5.HTM", "f-d99999999999.htm"])


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_latest_by_key_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, t int, id int")
    one = {(r.k, r.t, r.id) for r in latest_by_key(df.coalesce(1), ["k"], ["t", "id"]).collect()}
    many = {(r.k, r.t, r.id) for r in latest_by_key(df.repartition(parts), ["k"], ["t", "id"]).collect()}
    expected = {}
    for k, t, i in rows:
        if k not in expected or (t, i) > expected[k][1:]:
            expected[k] = (k, t, i)
    assert one == many == set(expected.values())


@SETTINGS
@given(values=values_strategy)
def test_histogram_counts_sum_to_non_null_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    bins = histogram(df, "v", 50).collect()
    present = [v for v in values if v is not None]
    assert len(bins) == 50 and sum(b.n for b in bins) == len(present)


@SETTINGS
@given(values=st.lists(st.floats(-1e4, 1e4, allow_nan=False), min_size=1, max_size=60), parts=st.integers(1, 5))
def test_median_matches_numpy_under_any_partitioning(spark, values, parts):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double").repartition(parts)
    row = value_summary(df, ["g"], "v", {"median": 0.5, "q90": 0.9}).first()
    assert abs(row.median - np.quantile(values, 0.5)) < 1e-6 and abs(row.q90 - np.quantile(values, 0.9)) < 1e-6


@SETTINGS
@given(rows=st.lists(st.tuples(urls, st.one_of(st.none(), st.booleans()), st.one_of(st.none(), st.integers(1, 9))),
                     min_size=1, max_size=6, unique_by=lambda r: r[0]),
       done=st.lists(urls, max_size=4))
def test_queue_operations_are_idempotent(spark, rows, done):
    queue = spark.createDataFrame([(u, p, None, c) for u, p, c in rows], schemas.URL_QUEUE)
    done_df = spark.createDataFrame([(u,) for u in done], "source_url string")

    def snapshot(df):
        return sorted(map(tuple, df.collect()), key=str)

    filled = discovery.queue_backfill_ids(queue)
    assert snapshot(discovery.queue_backfill_ids(filled)) == snapshot(filled)
    marked = discovery.queue_mark_processed(queue, done_df)
    assert snapshot(discovery.queue_mark_processed(marked, done_df)) == snapshot(marked)
    assert marked.count() == queue.count()
    assert marked.where(F.col("url").isin(done) & (F.col("processed") != F.lit(True))).count() == 0
