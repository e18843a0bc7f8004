"""Set operations and order-insensitive table comparison.

``compare_tables`` answers "are these two tables equal?" in a fixed order of
checks: schemas field by field, then row counts, then the sets of distinct
rows.  The schema checks read no data.  The count and value
checks share one pass: both tables are tagged with their side, unioned and
grouped by every column, which costs one shuffle (partially aggregated, so
repeated rows collapse early) instead of two anti-joins per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrends.functions.columns import col

# Names of the checks, in the order they run.
CHECKS = ("field_count", "name", "type", "nullable", "metadata", "row_count", "values")


def difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` (``EXCEPT DISTINCT``; nulls equal nulls)."""
    return a.subtract(b)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` then ``b`` by column position, duplicates kept."""
    return a.union(b)


def symmetric_difference(
    a: DataFrame, b: DataFrame, side: str | None = None, labels: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Distinct rows found in exactly one of ``a`` and ``b``.

    One shuffle: rows of both sides grouped by every column, keeping the
    groups seen on one side only.  With ``side``, a column of that name tells
    which input each row came from (``labels``).
    """
    tag = "__side"
    tagged = a.withColumn(tag, F.lit(1)).union(b.withColumn(tag, F.lit(2)))
    cols = [col(c) for c in a.columns]
    grouped = tagged.groupBy(*cols).agg(F.min(tag).alias("_lo"), F.max(tag).alias("_hi"))
    one_sided = grouped.where(F.col("_lo") == F.col("_hi"))
    if side is None:
        return one_sided.select(*cols)
    which = F.when(F.col("_lo") == 1, F.lit(labels[0])).otherwise(F.lit(labels[1]))
    return one_sided.select(*cols, which.alias(side))


def schema_mismatch(a: DataFrame, b: DataFrame, compare_nullable: bool = False) -> str | None:
    """The first failing schema check (field_count, name, type, nullable, metadata), or None."""
    fa, fb = a.schema.fields, b.schema.fields
    if len(fa) != len(fb):
        return "field_count"
    for x, y in zip(fa, fb):
        if x.name != y.name:
            return "name"
        if x.dataType != y.dataType:
            return "type"
        if compare_nullable and x.nullable != y.nullable:
            return "nullable"
        if x.metadata != y.metadata:
            return "metadata"
    return None


def compare_tables(a: DataFrame, b: DataFrame, compare_nullable: bool = False) -> DataFrame:
    """One row ``equal boolean, reason string``: the first failed check, null when equal.

    Rows are compared as sets after the counts: ``[1,1,2]`` equals
    ``[1,2,2]``.  Column order matters; nulls equal nulls.
    """
    spark = a.sparkSession
    reason = schema_mismatch(a, b, compare_nullable)
    if reason is not None:
        return spark.createDataFrame([(False, reason)], "equal boolean, reason string")
    if a.count() != b.count():  # Parquet footers answer this without reading rows
        return spark.createDataFrame([(False, "row_count")], "equal boolean, reason string")
    side = "__side"
    tagged = a.withColumn(side, F.lit(1)).union(b.withColumn(side, F.lit(2)))
    sides = tagged.groupBy(*[col(c) for c in a.columns]).agg(F.min(side).alias("_a"), F.max(side).alias("_b"))
    differing = sides.agg(F.count_if(F.col("_a") == F.col("_b")).alias("_n"))
    failed = F.when(F.col("_n") > 0, F.lit("values"))
    return differing.select(failed.isNull().alias("equal"), failed.alias("reason"))
