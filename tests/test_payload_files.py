"""Enriched tables from exported files: reference SQL, and independence of the number of files."""

from __future__ import annotations

from collections import Counter

import pytest
from compare import assert_same, duck

from vitrina.plans import payload_files, silver
from vitrina.session import snapshot_path
from vitrina.sources import tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_products_from_files(spark, request, folder):
    data = request.getfixturevalue(folder)
    found = payload_files.enriched_from_json_files_job(spark, data)
    assert_same(found, duck(data), payload_files.ENRICHED_FROM_JSON_FILES_SQL)
    ids = silver.products_enriched(tables.bronze(spark, data)).select("product_id")
    assert ids.count() == found.count() == found.join(ids, "product_id").count()


def test_files_and_their_order_do_not_matter(spark, odd):
    bronze, found = tables.bronze(spark, odd), []
    for rows in (bronze.coalesce(1), bronze.unionByName(bronze).repartition(7)):
        path = snapshot_path(spark, "payload_files_test")
        payload_files.export_payloads(rows, path)
        found.append({name: Counter(map(str, df.collect())) for name, df in payload_files.enriched_from_files(spark, path).items()})
    assert found[0] == found[1] and all(found[0].values())
