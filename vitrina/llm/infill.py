"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix, in two orders.

A text is a row of units, lines unless told otherwise. One ``fullmatch`` of ``(unit)*`` with the
``regex`` library finds them all, because that library keeps every repetition of a group:
``match.ends(1)`` holds the end of each unit, so its length is the number of units and both cuts are
looked up in it. The rest is Spark's own text functions.

Both cuts and the form depend only on the seed and the row's key, so reruns and repeated rows agree:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
* ``plain``: the text as it was, for a given share of rows and wherever a cut would not be reversible
  (no text, or a marker inside the text).

Odd input: a null text is an empty one; a null key counts as an empty one; an empty table stays empty;
existing columns called like the results are replaced. Parts may be empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULTS = ("units", "form", "prefix_chars", "middle_chars", "output")


def _number(digest: Column, place: int) -> Column:
    """The ``place``-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def _cut(text: Column, first: Column, second: Column, unit: str) -> Column:
    """Number of units, and the two cuts in characters; draws are reduced to 0 … number of units."""
    units = regex.compile(f"({unit})*")

    @F.pandas_udf("units long, low long, high long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, firsts, seconds in batches:
            found = []
            for own, a, b in zip(texts, firsts, seconds):
                match = units.fullmatch(own)
                if match is None:
                    raise ValueError(f"the units {unit!r} do not cover a text")
                ends = [0, *match.ends(1)]
                low, high = sorted((a % len(ends), b % len(ends)))
                found.append((len(ends) - 1, ends[low], ends[high]))
            yield pd.DataFrame(found, columns=["units", "low", "high"])

    return cut(text, first, second)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = LINES, seed: int = 7,
                   share: int = 100, spm_share: int = 50) -> DataFrame:
    """``docs`` with the columns of `RESULTS`.

    ``share`` percent of the rows are cut, ``spm_share`` percent of those come suffix first. ``unit`` is a
    pattern without groups that never matches the empty text; a run of units must cover every text.
    ``prefix_chars`` and ``middle_chars`` are null for plain rows.
    """
    own = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in RESULTS]
    rows = docs.select(*kept, own.alias("_text"), digest.alias("_digest"))
    rows = rows.withColumn("_cut", _cut(F.col("_text"), _number(F.col("_digest"), 0), _number(F.col("_digest"), 1), unit))
    full, low, high = F.col("_text"), F.col("_cut.low").cast("int"), F.col("_cut.high").cast("int")
    plain = (full == "") | full.rlike("|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE)))) | (
        _number(F.col("_digest"), 2) % 100 >= share)
    form = F.when(plain, "plain").when(_number(F.col("_digest"), 3) % 100 < spm_share, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(full, F.lit(1), low))
    suffix = F.concat(F.lit(SUFFIX), F.substring(full, high + 1, F.length(full)))
    middle = F.concat(F.lit(MIDDLE), F.substring(full, low + 1, high - low))
    rows = rows.withColumn("form", form)
    output = F.when(F.col("form") == "plain", full).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(
        F.concat(suffix, prefix, middle))
    cut_only = F.col("form") != "plain"
    return rows.select(*kept, F.col("_cut.units").alias("units"), "form", F.when(cut_only, F.col("_cut.low")).alias("prefix_chars"),
                       F.when(cut_only, F.col("_cut.high") - F.col("_cut.low")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` of the given form was made from."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))
