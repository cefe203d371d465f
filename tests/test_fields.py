"""The field inventory against DuckDB's JSON functions, and single texts against lists of fields."""

from __future__ import annotations

import pytest
from compare import assert_same, duck

from vitrina.plans import fields


def test_inventory_matches_reference_sql(spark, sf001):
    assert_same(fields.payload_field_inventory_job(spark, sf001), duck(sf001), fields.PAYLOAD_FIELD_INVENTORY_SQL)


@pytest.mark.parametrize("text, found", [
    ('{"a":1,"a":"x"}', {("a", "string")}),
    ('{"a":[],"b":{},"":null}', {("a", "array"), ("b", "object"), ("", "null")}),
    ('{"a":[1,"x",[true,{"b.c":1.5}]]}', {("a", "array"), ("a[]", "number"), ("a[]", "string"), ("a[]", "array"), ("a[][]", "boolean"),
                                          ("a[][]", "object"), ("a[][].b.c", "number")}),
    ('{"":{"a":1}}', {("", "object"), (".a", "number")}),
    ("[[1]]", {("[]", "array"), ("[][]", "number")}),
    ("7", set()), ("", set()), ('{"a":1} x', set()), ('{"a":NaN}', set()), ("{'a':1}", set()),
])
def test_fields_of_a_text(text, found):
    assert fields.field_types(text) == found
