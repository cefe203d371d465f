"""In-row work on nested payload arrays: specification maps and star counts.

These run on the one surviving row of a product, with higher-order functions (``transform``,
``filter``, ``aggregate``), so nothing is exploded, regrouped and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.json import json_items, json_path


def whole_parameter_groups(parsed: Column, text: Column, path: str) -> Column:
    """``parsed`` parameter groups, or those at ``path`` of ``text`` element by element where a part is missing.

    An element that is no object makes the parser drop the array around it. Reading the groups,
    their parameters and the values one by one keeps all others.
    """
    def group(g: Column) -> Column:
        return F.struct(json_path(g, "$.name").alias("name"), F.transform(json_items(g, "$.params"), param).alias("params"))

    def param(p: Column) -> Column:
        values = F.transform(json_items(p, "$.values"), lambda v: F.struct(json_path(v, "$.desc").alias("desc")))
        return F.struct(json_path(p, "$.name").alias("name"), values.alias("values"))

    complete = F.forall(parsed, lambda g: g["params"].isNotNull() & F.forall(g["params"], lambda p: p["values"].isNotNull()))
    return F.when(complete, parsed).otherwise(F.transform(json_items(text, path), group))


def spec_entries(parameter_groups: Column) -> Column:
    """Array of ``(name, value)`` over groups then params in document order.

    Only entries with a non-NULL name whose first value has a non-NULL ``desc`` are kept; a group
    whose ``params`` is NULL is skipped without hiding the others.
    """
    params = F.flatten(F.array_compact(F.transform(parameter_groups, lambda g: g.getField("params"))))
    pairs = F.transform(
        params,
        lambda p: F.struct(
            p.getField("name").alias("name"),
            F.get(p.getField("values"), 0).getField("desc").alias("value"),
        ),
    )
    return F.filter(pairs, lambda e: e.getField("name").isNotNull() & e.getField("value").isNotNull())


def spec_map(parameter_groups: Column) -> Column:
    """Map of parameter name → first value's ``desc``; the first entry of a repeated name wins.

    NULL (not an empty map) when the product has no usable parameter.
    """
    entries = spec_entries(parameter_groups)
    names = F.transform(entries, lambda e: e.getField("name"))
    first_of_name = F.filter(entries, lambda e, i: F.array_position(names, e.getField("name")) == i + 1)
    return F.when(F.size(first_of_name) > 0, F.map_from_entries(first_of_name))


def star_count(ratings: Column, star: int) -> Column:
    """Sum of ``count`` over rating entries whose ``value`` is ``star``; NULL if none has a count."""
    matching = F.filter(ratings, lambda r: r.getField("value").try_cast("int") == star)
    return F.aggregate(
        matching,
        F.lit(None).cast("bigint"),
        lambda acc, r: F.when(
            r.getField("count").try_cast("bigint").isNull(), acc
        ).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + r.getField("count").try_cast("bigint")),
    )


def star_counts(ratings: Column) -> list[Column]:
    """``stars_1`` … ``stars_5`` columns; values outside 1–5 are ignored."""
    return [star_count(ratings, k).alias(f"stars_{k}") for k in range(1, 6)]
