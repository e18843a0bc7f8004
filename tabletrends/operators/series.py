"""Yearly series: previous-year values, change, percent change, typing, zero fill.

A wide table carries one row per area and one text column per year.  The
previous year's cell of a row is simply its neighbouring column, so the
year-over-year table is produced in wide form and then unpivoted: a narrow
projection plus one generator, with no shuffle and no sort.  ``with_previous``
is the general long-form version (a ``lag`` window) for tables that are
already long.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabletrends.functions.columns import col
from tabletrends.functions.numbers import parse_double, parse_long_truncating, zero_if_missing
from tabletrends.operators.reshape import matching_columns, year_of

YEAR_PATTERN = "y[0-9]{4}"


def dedupe_series(wide: DataFrame, key: str = "country_code") -> DataFrame:
    """Exact duplicate rows counted once, so each ``key`` is one series.

    A hash aggregate on all columns as grouping keys: no sort of the wide
    text rows, and copies (of a hot key too) collapse on the map side before
    the shuffle.  ``key`` names the series key the caller relies on.
    """
    if key not in wide.columns:
        raise ValueError(f"no column {key!r}")
    return wide.distinct()


def series_cells(
    wide: DataFrame,
    ids: Sequence[str],
    pattern: str = YEAR_PATTERN,
) -> DataFrame:
    """Long rows ``ids..., Year int, cell, prev_cell`` from a wide table.

    ``prev_cell`` is the same row's cell of the column for ``Year - 1`` (null
    when there is no such column), read from the wide row itself.
    """
    names = matching_columns(wide, pattern)
    if not names:
        raise ValueError(f"no column matches {pattern!r}")
    by_year = {year_of(name): name for name in names}
    null_text = F.lit(None).cast("string")
    rows = [
        F.struct(
            F.lit(year).cast("int").alias("Year"),
            col(name).cast("string").alias("cell"),
            (col(by_year[year - 1]).cast("string") if year - 1 in by_year else null_text).alias(
                "prev_cell"
            ),
        )
        for year, name in by_year.items()
    ]
    return wide.select(*[col(i) for i in ids], F.inline(F.array(*rows)))


def change(current: str | Column, previous: str | Column) -> Column:
    """Current minus previous, both text read as doubles; null if either is null."""
    return parse_double(current) - parse_double(previous)


def percent_change(
    current: str | Column, previous: str | Column, base: str = "current"
) -> Column:
    """Change as a percentage of the **current** value (``base='current'``) or the previous one.

    Dividing by the current value is this report's convention: 10 to 20 is
    50%.  A zero divisor gives null.
    """
    divisor = current if base == "current" else previous
    if base not in ("current", "previous"):
        raise ValueError("base must be 'current' or 'previous'")
    return F.try_divide(change(current, previous), parse_double(divisor)) * F.lit(100.0)


def year_over_year(
    wide: DataFrame,
    key: str = "country_code",
    extra: Sequence[str] = ("country_name",),
    pattern: str = YEAR_PATTERN,
    fill: float | None = 0,
    base: str = "current",
) -> DataFrame:
    """Wide table to ``key, extra..., Year, Population, population_previous_year,
    population_change, change_percent``, one row per series and year column.

    ``Population`` is the cell parsed to bigint (decimals truncated);
    ``population_previous_year`` is the previous year's raw text.  With
    ``fill=0`` (the default) null and NaN in the numeric columns become 0
    after the arithmetic; ``fill=None`` keeps them.
    """
    cells = series_cells(dedupe_series(wide, key), [key, *extra], pattern)
    out = cells.select(
        col(key),
        *[col(e) for e in extra],
        "Year",
        parse_long_truncating("cell").alias("Population"),
        F.col("prev_cell").alias("population_previous_year"),
        change("cell", "prev_cell").alias("population_change"),
        percent_change("cell", "prev_cell", base).alias("change_percent"),
    )
    if fill is None:
        return out
    return out.select(
        col(key),
        *[col(e) for e in extra],
        "Year",
        F.coalesce("Population", F.lit(int(fill)).cast("bigint")).alias("Population"),
        "population_previous_year",
        zero_if_missing("population_change").alias("population_change"),
        zero_if_missing("change_percent").alias("change_percent"),
    )


def with_previous(
    df: DataFrame, key: str | Sequence[str], order: str, value: str, out: str
) -> DataFrame:
    """Add ``out``: the ``value`` of the previous row of the same key in ``order``.

    Null on the first row of each key.  This is a row lag, not a calendar one;
    keys and order values should be unique together or the lag is arbitrary.
    Spark shuffles by key once and sorts within partitions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(order))
    return df.withColumn(out, F.lag(col(value), 1).over(window))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns in place; values that do not fit become null instead of failing.

    Text going to an integer type is truncated toward zero through a decimal,
    so ``'12.7'`` gives 12 and ``'1e3'`` gives 1000.
    """
    casts = {}
    for name, type_name in types.items():
        source = df.schema[name].dataType.simpleString()
        if source == "string" and type_name in ("bigint", "long", "int", "integer", "smallint"):
            casts[name] = parse_long_truncating(name).try_cast(type_name)
        else:
            casts[name] = col(name).try_cast(type_name)
    return df.withColumns(casts)


def fill_numeric(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace null and NaN by ``value`` in the numeric columns only; text columns keep nulls."""
    fills = {}
    for field in df.schema.fields:
        if not isinstance(field.dataType, NumericType):
            continue
        type_name = field.dataType.simpleString()
        c = col(field.name)
        if type_name in ("double", "float"):
            fills[field.name] = F.coalesce(F.nanvl(c, F.lit(float(value))), F.lit(float(value))).cast(
                type_name
            )
        else:
            fills[field.name] = F.coalesce(c, F.lit(value).cast(type_name))
    return df.withColumns(fills) if fills else df
