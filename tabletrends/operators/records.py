"""Person records: parsing text lines, record maps and the adult flag.

The record-level functions (a parser, an age shift, an adult test) are
column expressions, so Spark runs them in generated code.  The one scalar Python function, ``isAdultUDF``, is vectorized through
Arrow and registered by name so SQL text can call it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

from tabletrends.functions.columns import col
from tabletrends.functions.numbers import is_int32_text

TOO_FEW_FIELDS = "too_few_fields"
BAD_AGE = "bad_age"


def split_fields(value: str | Column, sep: str = ",") -> Column:
    """Fields of a delimited line with Java ``split`` rules: trailing empty fields dropped."""
    escaped = re.escape(sep)
    stripped = F.regexp_replace(col(value), f"(?:{escaped})+$", "")
    return F.split(stripped, escaped, -1)


def parse_records(
    df: DataFrame, value: str = "value", sep: str = ",", keep: tuple[str, ...] = ("line_id",)
) -> DataFrame:
    """Parse ``name<sep>age<sep>country`` lines to ``keep..., NAME, AGE, COUNTRY, reason``.

    A line is malformed when fewer than three fields remain after dropping
    trailing empty ones (``too_few_fields``, checked first) or when the second
    field is not an optional sign and ASCII digits within the int range
    (``bad_age``).  Fields are not trimmed; fields past the third are ignored.
    Malformed lines get null record fields and a reason; good ones a null
    reason.  Use ``good_records``/``bad_records`` to split the result.
    """
    parsed = df.select(
        *[col(k) for k in keep],
        col(value).alias("value"),
        split_fields(value, sep).alias("_fields"),
    ).withColumn("reason", _reason_from(F.col("_fields")))
    ok = F.col("reason").isNull()
    return parsed.select(
        *[col(k) for k in keep],
        "value",
        F.when(ok, F.get("_fields", 0)).alias("NAME"),
        F.when(ok, F.get("_fields", 1).try_cast("int")).alias("AGE"),
        F.when(ok, F.get("_fields", 2)).alias("COUNTRY"),
        "reason",
    )


def _reason_from(fields: Column) -> Column:
    return F.when(F.size(fields) < 3, F.lit(TOO_FEW_FIELDS)).when(
        ~F.coalesce(is_int32_text(F.get(fields, 1)), F.lit(False)), F.lit(BAD_AGE)
    )


def good_records(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The well-formed rows of ``parse_records`` as ``keep..., NAME, AGE, COUNTRY``."""
    return parsed.where(F.col("reason").isNull()).select(
        *[col(k) for k in keep], "NAME", "AGE", "COUNTRY"
    )


def bad_records(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The malformed rows of ``parse_records`` as ``keep..., value, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(*[col(k) for k in keep], "value", "reason")


def shift(df: DataFrame, column: str = "AGE", by: int = 10) -> DataFrame:
    """Add ``by`` to an integer column in place; null stays null, overflow gives null."""
    return df.withColumn(column, F.try_add(col(column), F.lit(by)))


def flag_above(
    df: DataFrame, column: str = "AGE", threshold: int = 18, out: str = "isAdult"
) -> DataFrame:
    """Add boolean ``out``: ``column > threshold`` (so 18 is not above 18); null for null."""
    return df.withColumn(out, col(column) > F.lit(threshold))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals the literal ``value``; the filter reaches the scan."""
    return df.where(col(column) == F.lit(value))


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not null."""
    return df.where(col(key).isNotNull())


@F.pandas_udf(BooleanType())
def is_adult(age: pd.Series) -> pd.Series:
    """Vectorized adult test, ``age > 18``; a missing age gives a missing flag."""
    flags = (age > 18).astype(object)
    flags[age.isna()] = None
    return flags


IS_ADULT_UDF = "isAdultUDF"


def register_scalar(spark: SparkSession, name: str, fn: Callable, return_type: DataType | str | None = None):
    """Register a scalar function in the session under ``name`` (callable from SQL)."""
    if return_type is None:
        return spark.udf.register(name, fn)
    return spark.udf.register(name, fn, return_type)


def register_is_adult(spark: SparkSession) -> None:
    """Register ``isAdultUDF`` (int to boolean) in the session."""
    register_scalar(spark, IS_ADULT_UDF, is_adult)


def with_udf(df: DataFrame, out: str, name: str, *cols: str) -> DataFrame:
    """Add ``out`` by calling the session function ``name`` on ``cols``, by name."""
    return df.withColumn(out, F.call_function(name, *[col(c) for c in cols]))
