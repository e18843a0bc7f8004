"""Keyed upsert into a Parquet table.

The rows are stored by a hash bucket of their leading key.  A merge joins the
buckets that receive rows with the updates and writes the result beside the old
files as a new version; files in use are never replaced.  A version counts once the
small table ``versions`` lists its buckets, which is one file added in one step.
An interrupted merge therefore leaves the table as it was, and merging again writes
the same rows again.  Merges into one table must run one after another.

Old versions stay readable for jobs that began before a merge; they can be deleted
when no such job is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tabletrends.functions.columns import col

BUCKET = "bucket"
VERSION = "version"


def _bucketed(df: DataFrame, bucket_key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(col(bucket_key)), F.lit(buckets)).cast("int"))


def _add_version(df: DataFrame, path: str, buckets: Iterable[int], number: int, mode: str = "append") -> None:
    """Write the rows of ``buckets``, then make them the newest ones."""
    version = f"{number:06d}-{uuid.uuid4().hex}"
    df.write.partitionBy(BUCKET).parquet(f"{path}/rows/{VERSION}={version}")
    listed = df.sparkSession.createDataFrame(
        [(bucket, number, version) for bucket in buckets], f"{BUCKET} int, number int, {VERSION} string"
    )
    listed.coalesce(1).write.mode(mode).parquet(f"{path}/versions")


def _newest(spark: SparkSession, path: str) -> list:
    """For each bucket its newest version, with the version's number."""
    listed = spark.read.parquet(f"{path}/versions")
    return listed.groupBy(BUCKET).agg(F.max(F.struct("number", VERSION)).alias("newest")).select(
        BUCKET, "newest.*"
    ).collect()


def _rows(spark: SparkSession, path: str, rows: StructType | None, newest: list) -> DataFrame:
    """The stored rows of the listed buckets; other folders are not read."""
    reader = spark.read
    if rows is not None:
        folders = [StructField(VERSION, StringType(), True), StructField(BUCKET, IntegerType(), True)]
        reader = reader.schema(StructType([*rows.fields, *folders]))
    by_version: dict[str, list[int]] = {}
    for row in newest:
        by_version.setdefault(row[VERSION], []).append(row[BUCKET])
    wanted = F.lit(False)
    for version, buckets in by_version.items():
        wanted = wanted | ((F.col(VERSION) == version) & F.col(BUCKET).isin(buckets))
    return reader.parquet(f"{path}/rows").where(wanted).drop(VERSION)


def write_keyed_table(df: DataFrame, path: str, bucket_key: str, buckets: int = 64) -> None:
    """Create the table at ``path`` from ``df``; an existing table is an error."""
    _add_version(_bucketed(df, bucket_key, buckets), path, range(buckets), 0, mode="errorifexists")


def read_keyed_table(spark: SparkSession, path: str, rows: StructType | None = None) -> DataFrame:
    """The newest rows of a keyed table.

    Pass the row schema ``rows`` to read a table that may still be empty.
    """
    return _rows(spark, path, rows, _newest(spark, path)).drop(BUCKET)


def merge_into(
    spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], bucket_key: str
) -> None:
    """Upsert ``updates`` into the table at ``path`` on ``keys``.

    Each key present in ``updates`` takes the update's values for every other
    column, nulls included; keys only in the table keep their row; nothing is
    deleted.  ``updates`` must hold one row per key and the table's columns.
    """
    newest = _newest(spark, path)  # one row per bucket
    incoming = _bucketed(updates, bucket_key, len(newest))
    touched = {r[0] for r in incoming.select(BUCKET).distinct().collect()}
    if not touched:
        return
    current = _rows(spark, path, updates.schema, [row for row in newest if row[BUCKET] in touched])
    t, u = current.alias("t"), incoming.alias("u")
    joined = t.join(u, [F.col(f"t.{k}") == F.col(f"u.{k}") for k in keys], "full_outer")
    in_update = F.col(f"u.{keys[0]}").isNotNull()
    merged = joined.select(
        *[F.when(in_update, F.col(f"u.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c) for c in incoming.columns]
    )
    _add_version(merged, path, sorted(touched), 1 + max(row["number"] for row in newest))
