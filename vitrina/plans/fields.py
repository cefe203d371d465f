"""Inventory of the fields in the API's payloads, to notice when they change."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.basic import bronze_valid
from vitrina.sources import tables

TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def field_types(text: str) -> set[tuple[str, str]]:
    """Path and type of every value inside a JSON text; nothing for other texts.

    Keys are joined by dots, ``[]`` stands for any element. Of a key repeated in one object the last value
    counts. Lone surrogates in keys are replaced, since tables can't hold them.
    """
    try:
        waiting = [(None, json.loads(text, parse_constant=_no_constant))]
    except (ValueError, RecursionError):
        return set()
    found = set()
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(key if path is None else f"{path}.{key}", v) for key, v in value.items()]
        else:
            inner = [(f"{path or ''}[]", v) for v in value] if isinstance(value, list) else []
        found.update((p, TYPES[type(v)]) for p, v in inner)
        waiting += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return {(p.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), kind) for p, kind in found}


def _fields(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(lambda text: [{"path": p, "json_type": kind} for p, kind in field_types(text)])


def payload_field_inventory(bronze: DataFrame) -> DataFrame:
    """Per endpoint, path and JSON type: payloads that have it, with their first and last batch.

    Fields of successful responses at any depth, whether a job reads them or not. No declared schema can list
    unknown fields, so each payload is read once in Python; only its distinct fields come back.
    """
    fields = F.pandas_udf(_fields, "array<struct<path: string, json_type: string>>")
    found = bronze_valid(bronze).select("endpoint", "batch_id", F.explode(fields("raw_response")).alias("field"))
    return found.groupBy("endpoint", "field.path", "field.json_type").agg(
        F.count(F.lit(1)).alias("payloads"), F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))


def payload_field_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_field_inventory(tables.bronze(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PAYLOAD_FIELD_INVENTORY_SQL = r"""
WITH f AS (
  SELECT b.id, b.endpoint, b.batch_id, regexp_replace(regexp_replace(t.fullkey, '^\$\.?', ''), '\[[0-9]+\]', '[]', 'g') AS path,
    CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM bronze_raw_responses b, LATERAL json_tree(b.raw_response::JSON) t
  WHERE http_status = 200 AND raw_response IS NOT NULL AND json_valid(raw_response))
SELECT endpoint, path, json_type, count(DISTINCT id) AS payloads, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM f WHERE path <> '' GROUP BY ALL"""
