"""Counts, thresholds, sorts, ranks and previews.

Every keyed count is a hash aggregate with a partial (map-side) step, so a
key holding a large share of the rows is reduced to one row per partition
before the shuffle.  Global ranks are numbered without moving all rows into
one partition: the rows are range-sorted across partitions, numbered within
each partition, and shifted by the sizes of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletrends.functions.columns import col
from tabletrends.sources.folders import checkpointed


def row_count(df: DataFrame, out: str = "n") -> DataFrame:
    """One row: the number of rows of ``df``, copies included."""
    return df.agg(F.count(F.lit(1)).alias(out))


def count_by(df: DataFrame, key: str | Sequence[str], out: str = "count") -> DataFrame:
    """Occurrences per key (nulls form their own group), as ``key..., out bigint``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias(out))


def having_above(counts: DataFrame, threshold: int = 5, column: str = "count") -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold`` (5 is dropped, 6 kept)."""
    return counts.where(col(column) > F.lit(threshold))


def sort_by_count(counts: DataFrame, key: str = "word", column: str = "count") -> DataFrame:
    """Sort by descending count, ties by ascending key (byte order)."""
    return counts.orderBy(col(column).desc(), col(key).asc())


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Add ``out``, the 1-based position of each row in the total ``order``.

    ``order`` must be a total order (ties broken down to a unique key), so
    the positions are unique and consecutive.  The sorted rows, numbered
    within their partitions, are written to the checkpoint folder so the
    numbering is fixed; a tiny table of partition sizes (one row per
    partition, broadcast) turns local numbers into global ones.
    """
    numbered = checkpointed(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    sizes = numbered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_local").alias("_first")
    )
    preceding = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        "_first",
        F.coalesce(F.sum("_size").over(preceding), F.lit(0)).alias("_offset"),
    )
    ranked = numbered.join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + (F.col("_local") - F.col("_first")) + F.lit(1)
    return ranked.withColumn(out, position.cast("bigint")).drop(
        "_part", "_local", "_first", "_offset"
    )


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows as a table; with ``order_by``, a top-n in that order.

    A top-n keeps ``n`` rows per partition and merges them, never sorting
    the whole table.
    """
    if order_by:
        df = df.orderBy(*[col(c) if isinstance(c, str) else c for c in order_by])
    return df.limit(n)


def first_keys(df: DataFrame, key: str, n: int | None = 10) -> DataFrame:
    """Up to ``n`` smallest distinct non-null values of ``key`` (byte order); ``n=None`` gives all."""
    keys = df.select(col(key)).where(col(key).isNotNull()).distinct()
    if n is None:
        return keys
    return keys.orderBy(col(key)).limit(n)
