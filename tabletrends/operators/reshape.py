"""Column selection, renaming and wide-to-long reshaping.

Column choice happens on the driver from the schema alone (no data is read),
then the data moves through one ``select``/``unpivot`` that Catalyst folds
into the scan's projection.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from tabletrends.functions.columns import col


def matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Names of the columns whose whole name matches ``pattern``, in schema order.

    Matching is case-sensitive (``re.fullmatch``), unlike ``DataFrame.colRegex``.
    """
    regex = re.compile(pattern)
    return [name for name in df.columns if regex.fullmatch(name)]


def select_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Keep the columns whose whole name matches ``pattern``; no match keeps none."""
    return df.select(*[col(name) for name in matching_columns(df, pattern)])


def prefix_columns(df: DataFrame, pattern: str = "[0-9]{4}", prefix: str = "year_") -> DataFrame:
    """Rename every matching column to ``prefix + name`` in one projection (``2020`` -> ``year_2020``)."""
    mapping = {name: prefix + name for name in matching_columns(df, pattern)}
    return df.withColumnsRenamed(mapping) if mapping else df


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Keep or reorder columns, names taken literally."""
    return df.select(*[col(c) for c in cols])


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    label: Callable[[str], str] = lambda name: name,
    variable: str = "Year",
    value: str = "Population",
) -> DataFrame:
    """Wide to long: one row per input row and listed column.

    The new ``variable`` column holds ``label(column name)`` as a string and
    ``value`` the cell, nulls included; ``ids`` are copied and every other
    column is dropped.  Runs as a narrow ``Expand`` with no shuffle.
    """
    if not columns:
        raise ValueError("no columns to unpivot; check the column pattern")
    cells = [col(c).alias(label(c)) for c in columns]
    wide = df.select(*[col(i) for i in ids], *cells)
    return wide.unpivot(
        [col(i) for i in ids], [col(label(c)) for c in columns], variable, value
    )


def unpivot_years(
    df: DataFrame,
    key: str | Sequence[str] = "Country Name",
    pattern: str = "y[0-9]{4}",
    variable: str = "Year",
    value: str = "Population",
) -> DataFrame:
    """Unpivot the year columns (whole name matching ``pattern``) to ``key, Year, Population``.

    The year label is the four digits at the end of the column name, as text
    (``y2020`` and ``year_2020`` both give ``'2020'``).
    """
    ids = [key] if isinstance(key, str) else list(key)
    years = matching_columns(df, pattern)
    return unpivot_columns(df, ids, years, label=_year_label, variable=variable, value=value)


def _year_label(name: str) -> str:
    digits = re.search(r"([0-9]{4})$", name)
    if digits is None:
        raise ValueError(f"column {name!r} does not end in a four-digit year")
    return digits.group(1)


def year_of(name: str) -> int:
    """The year a column such as ``y2020`` or ``year_2020`` stands for."""
    return int(_year_label(name))
