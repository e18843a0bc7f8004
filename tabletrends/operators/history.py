"""The history of a keyed table: from which to which release each value held.

Every release adds one folder.  It holds the runs of equal values that are still going
on, and those that the release ended.  Runs that ended earlier are never written again.
A folder counts once the small table ``releases`` names it, so an interrupted addition
changes nothing.  Releases must be added one after another.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType

FROM, TO = "from_release", "to_release"
_GOING_ON, _ADDED = "going_on", "added"


def start_history(spark: SparkSession, path: str) -> None:
    """Create an empty history at ``path``; an existing one is an error."""
    spark.createDataFrame([], f"number int, {_ADDED} string").write.parquet(f"{path}/releases")


def _added(spark: SparkSession, path: str) -> list[str]:
    """The folders of all releases, the first release first."""
    listed = spark.read.schema(f"number int, {_ADDED} string").parquet(f"{path}/releases")
    return [row[_ADDED] for row in listed.orderBy("number").collect()]


def _runs(spark: SparkSession, path: str, rows: StructType, added: list[str], going_on: bool | None) -> DataFrame:
    """Stored runs: ended ones of every release, and those that go on after the last one."""
    schema = StructType([*rows.fields]).add(FROM, IntegerType()).add(TO, IntegerType())
    names = [*schema.names]
    if not added:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/runs/{_ADDED}={folder}" for folder in (added[-1:] if going_on else added)]
    reader = spark.read.schema(schema.add(_ADDED, StringType()).add(_GOING_ON, BooleanType()))
    found = reader.option("basePath", f"{path}/runs").parquet(*folders)
    last = F.col(_GOING_ON) & (F.col(_ADDED) == added[-1])
    return found.where(last if going_on else last | ~F.col(_GOING_ON)).select(names)


def add_release(path: str, release: DataFrame, number: int, keys: Sequence[str], value: str) -> None:
    """Add ``release`` as the next one to the history at ``path``; releases are numbered from 1.

    ``release`` holds one row per key, no key column null.  Adding a release that the
    history already has changes nothing, so a job may repeat its last step.
    """
    spark, added = release.sparkSession, _added(release.sparkSession, path)
    if number <= len(added):
        return
    if number != len(added) + 1:
        raise ValueError(f"release {number} cannot follow release {len(added)}")
    release = release.select(*keys, value)
    before = _runs(spark, path, release.schema, added, going_on=True).alias("b")
    now = release.alias("n")
    both = before.join(now, [F.col(f"b.{k}") == F.col(f"n.{k}") for k in keys], "full_outer")
    was, is_now = F.col(f"b.{keys[0]}").isNotNull(), F.col(f"n.{keys[0]}").isNotNull()
    same = was & is_now & F.col(f"b.{value}").eqNullSafe(F.col(f"n.{value}"))

    def run(side: str, first, last: int, going_on: bool):
        columns = [F.col(f"{side}.{c}").alias(c) for c in (*keys, value)]
        return F.struct(*columns, first.cast("int").alias(FROM), F.lit(last).alias(TO), F.lit(going_on).alias(_GOING_ON))

    ended = F.when(was & ~same, run("b", F.col(f"b.{FROM}"), number - 1, False))
    current = F.when(is_now, run("n", F.when(same, F.col(f"b.{FROM}")).otherwise(number), number, True))
    rows = both.select(F.inline(F.array_compact(F.array(ended, current))))
    folder = f"{number:06d}-{uuid.uuid4().hex}"
    rows.write.partitionBy(_GOING_ON).parquet(f"{path}/runs/{_ADDED}={folder}")
    listed = spark.createDataFrame([(number, folder)], f"number int, {_ADDED} string")
    listed.coalesce(1).write.mode("append").parquet(f"{path}/releases")


def read_history(spark: SparkSession, path: str, rows: str | StructType) -> DataFrame:
    """All runs: the columns ``rows`` of the releases, ``from_release`` and ``to_release``."""
    rows = spark.createDataFrame([], rows).schema
    return _runs(spark, path, rows, _added(spark, path), going_on=None)


def as_of(history: DataFrame, number: int) -> DataFrame:
    """The rows of one release."""
    return history.where(F.lit(number).between(F.col(FROM), F.col(TO))).drop(FROM, TO)
