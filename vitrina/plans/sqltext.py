"""Snippets for the DuckDB reference SQL kept beside each job.

Each job module holds, as top-level constants, DuckDB SQL that states what the job returns over the
same stored tables (registered as views under their table names); the tests run both and compare.
These helpers spell Spark's casting rules in DuckDB, whose own casts differ (``'4.5'::INT`` is 5
there, NULL here).
"""

from __future__ import annotations


def as_int(text: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') THEN TRY_CAST(trim({text}) AS INTEGER) END)"


def as_bigint(text: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') THEN TRY_CAST(trim({text}) AS BIGINT) END)"


def as_double(text: str) -> str:
    return f"TRY_CAST(trim({text}) AS DOUBLE)"


def as_decimal(text: str) -> str:
    return f"TRY_CAST(trim({text}) AS DECIMAL(18,4))"


def as_bool(text: str) -> str:
    t = f"lower(trim({text}))"
    return f"(CASE WHEN {t} IN ('t','true','y','yes','1') THEN true WHEN {t} IN ('f','false','n','no','0') THEN false END)"


def payload(column: str = "raw_response") -> str:
    """The payload as DuckDB JSON (NULL when it is not valid JSON)."""
    return f"(CASE WHEN json_valid({column}) THEN {column}::JSON END)"


def first_capture(text: str, pattern: str) -> str:
    """First capture of ``pattern``, NULL when it does not match (DuckDB gives '')."""
    return f"(CASE WHEN regexp_matches({text}, '{pattern}') THEN regexp_extract({text}, '{pattern}', 1) END)"


def href_id(href: str) -> str:
    return as_int(first_capture(href, r"commodities/(\d+)/"))


def url_id(url: str) -> str:
    found = f"coalesce({first_capture(url, r'-d([0-9]+)\.htm')}, {first_capture(url, 'dq=([0-9]+)')})"
    return as_int(found)
