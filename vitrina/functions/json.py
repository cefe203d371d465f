"""JSON column helpers.

Payloads are parsed once with ``from_json`` against a declared schema (see ``sources.schemas``);
``get_json_object`` serves single-path lookups.

``is_single_json`` is stricter than Spark's parsers, which stop after the first value and ignore
whatever follows (``{"a":1} junk`` parses as ``{"a":1}``). The text is accepted only if it stays valid
JSON inside both ``[ … ]`` and ``{"v": … }``: trailing text after the first value would have to
continue the array (``,`` or ``]``) and the object (``,`` then a key, or ``}``) at the same time, which
no text can do. Both checks run in the JVM and need no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Characters JSON treats as white space, plus form feed and vertical tab.
JSON_WHITESPACE = " \t\n\r\x0b\x0c"


# Spark's default parse mode, passed explicitly: Catalyst rewrites an option-less
# ``from_json(...).field`` into its own single-field ``from_json`` for every field a query touches,
# which parses the same payload once per column; with an option set, all columns share one parse.
PARSE_OPTIONS = {"mode": "PERMISSIVE"}


STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_invalid",
    "allowSingleQuotes": "false",
    "allowUnquotedControlChars": "false",
}


def parse_payload(text: Column | str, schema: StructType) -> Column:
    """Parse JSON text into a struct of the declared schema; invalid text gives a NULL struct."""
    return F.from_json(text, schema, PARSE_OPTIONS)


def json_items(text: Column | str, path: str) -> Column:
    """The elements of the JSON array at ``path`` as an array of texts; NULL when there is no array."""
    return F.from_json(F.get_json_object(text, path), "array<string>", PARSE_OPTIONS)


def object_array(parsed: Column, text: Column | str, path: str, item: StructType) -> Column:
    """``parsed``, the array of objects at ``path`` of ``text``, with its good elements kept in any case.

    Spark's parser gives up a whole array of objects that holds anything else. Only then its elements are
    parsed one by one; one that is no object gives NULL fields.
    """
    return F.coalesce(parsed, F.transform(json_items(text, path), lambda i: F.from_json(i, item, PARSE_OPTIONS)))


def json_path(text: Column | str, path: str) -> Column:
    """Text of the value at a JSONPath such as ``$.data.id``; NULL when absent or JSON null."""
    return F.get_json_object(text, path)


def json_encode(**fields: Column) -> Column:
    """Serialise named columns as one JSON object; no fields give ``{}``."""
    if not fields:
        return F.lit("{}")
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]))


def strip_body(text: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(JSON_WHITESPACE))


def is_single_json(text: Column | str) -> Column:
    """True when the whole text is exactly one JSON value (no trailing junk); NULL text gives false.

    Strict JSON: single quotes and raw control characters are not accepted.
    """
    t = F.col(text) if isinstance(text, str) else text
    in_array = F.get_json_object(F.concat(F.lit("["), t, F.lit("]")), "$")
    in_object = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), "v string, _invalid string", STRICT_OPTIONS)
    return F.coalesce(in_array.isNotNull() & in_object.isNotNull() & in_object["_invalid"].isNull(), F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when the stripped text is exactly one JSON object."""
    s = strip_body(text)
    return F.coalesce(s.startswith("{") & is_single_json(s), F.lit(False))


def canonical_json(text: Column | str) -> Column:
    """JSON text with object keys in sorted order, for comparing documents as parsed JSON.

    Falls back to the text itself when it cannot be parsed as a variant (for example repeated keys).
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.to_json(F.try_parse_json(t)), t)
