"""Rendering rows as report text.

The formats of the reports and saved files:

* person description: ``Nom: <NAME> a <AGE>ans`` (no space before ``ans``);
* word counts: ``<word> : <count>`` in reports and ``(<word>,<count>)`` in
  saved files, the word never escaped;
* fitted lines: ``<key>: y = <slope>x + <intercept>`` with 4 decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabletrends.functions.columns import col

# Text pieces of the person description line, in order.
DESCRIPTION_PREFIX = "Nom: "
DESCRIPTION_MIDDLE = " a "
DESCRIPTION_SUFFIX = "ans"

# Format of a fitted line; both numbers with 4 decimals.
EQUATION_FORMAT = "%s: y = %.4fx + %.4f"


def describe_person(name: str | Column, age: str | Column) -> Column:
    """``Nom: <NAME> a <AGE>ans``; a null name prints as ``null``, a null age gives null."""
    a = col(age)
    text = F.concat(
        F.lit(DESCRIPTION_PREFIX),
        F.coalesce(col(name), F.lit("null")),
        F.lit(DESCRIPTION_MIDDLE),
        a.cast("string"),
        F.lit(DESCRIPTION_SUFFIX),
    )
    return F.when(a.isNotNull(), text)


def format_count(word: str | Column, count: str | Column, style: str = "file") -> Column:
    """Render a word and its count: ``style='report'`` gives ``w : n``, ``'file'`` gives ``(w,n)``."""
    w, n = col(word), col(count).cast("string")
    if style == "report":
        return F.concat(w, F.lit(" : "), n)
    if style == "file":
        return F.concat(F.lit("("), w, F.lit(","), n, F.lit(")"))
    raise ValueError(f"unknown style {style!r}; use 'report' or 'file'")


def trend_equation(key: str | Column, slope: str | Column, intercept: str | Column) -> Column:
    """``<key>: y = <slope>x + <intercept>``, numbers with 4 decimals."""
    return F.format_string(EQUATION_FORMAT, col(key), col(slope), col(intercept))
