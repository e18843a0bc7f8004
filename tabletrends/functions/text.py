"""Text expressions: line length and space tokenization.

Both follow the semantics of Java strings, which is what the text jobs were
specified against:

* length counts UTF-16 code units, so a character outside the Basic
  Multilingual Plane counts 2 (Spark's ``length`` counts code points);
* tokens come from splitting at every single space U+0020 with Java's
  ``String.split(" ")`` rules: empty tokens between adjacent spaces or before a
  leading space are kept, trailing empty tokens are dropped, an empty line
  gives one empty token and a line of only spaces gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabletrends.functions.columns import col


def utf16_length(value: str | Column) -> Column:
    """Number of UTF-16 code units of a string, as an int (null for null)."""
    encoded = F.encode(col(value), "UTF-16LE")
    return F.shiftright(F.octet_length(encoded), 1).cast("int")


def line_length(value: str | Column) -> Column:
    """Length of a text line as Java's ``String.length`` counts it."""
    return utf16_length(value)


def split_tokens(value: str | Column) -> Column:
    """``array<string>`` of the space-separated tokens of a line.

    ``rtrim`` removes only U+0020, so tabs and no-break spaces stay inside
    tokens.  Splitting the right-trimmed line drops exactly the trailing empty
    tokens Java drops; the only case left over is a non-empty line made of
    spaces, which Java maps to no token at all.
    """
    v = col(value)
    trimmed = F.rtrim(v)
    return F.when(
        (trimmed == F.lit("")) & (v != F.lit("")),
        F.array().cast("array<string>"),
    ).otherwise(F.split(trimmed, " ", -1))
