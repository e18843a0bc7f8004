"""Parsing numbers held as text, safe under ANSI mode.

Cells of the yearly population CSV arrive as text and may be empty, ``..``,
``NaN``, padded with white space, written as decimals or in exponent form, or
too large for 64 bits.  ``try_cast`` turns every unparsable value into null
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabletrends.functions.columns import col


def parse_long_truncating(value: str | Column) -> Column:
    """Text to bigint: integers exactly, decimals and exponents truncated toward 0.

    Surrounding white space is ignored (Spark's cast trims it).  Plain integers
    go straight to bigint so all 19 digits are kept; anything else goes through
    ``decimal(38,18)``, whose cast to bigint truncates toward zero.  Text that
    is not a number, NaN, infinities and values outside the 64-bit range
    give null.
    """
    v = col(value)
    return F.coalesce(
        v.try_cast("bigint"),
        v.try_cast("decimal(38,18)").try_cast("bigint"),
    )


def parse_double(value: str | Column) -> Column:
    """Text to double; white space ignored, ``NaN`` and infinities kept, other text null."""
    return col(value).try_cast("double")


def is_int32_text(value: str | Column) -> Column:
    """True when text is an optional sign and ASCII digits within the int range.

    The regex rejects spaces, decimals, exponents and non-ASCII digits that
    Spark's cast would otherwise accept or trim; ``try_cast`` then rejects
    values beyond the 32-bit range.
    """
    v = col(value)
    return v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("int").isNotNull()


def zero_if_missing(value: str | Column) -> Column:
    """Replace null and NaN by 0.0 in a double column."""
    v = col(value)
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))
