"""Shards of near-equal size over fixed virtual slots.

Every row belongs to one of a few thousand slots by the hash of its id, for good.
Only the small map from slots to shards changes: it is made from the bytes of each
slot, kept as numbered versions, and edited when sizes drift or shards are added, so
that few slots, and their rows, have to move.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletrends.llm.stored import stored
from tabletrends.sources.folders import run_folder

#: Virtual slots.  Changing the number moves every row, so it is chosen once.
SLOTS = 4096


def slot_of(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a row; rows without an id are spread by their text."""
    return F.pmod(F.when(key.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key)), F.lit(slots)).cast("int")


def balanced(sizes: list[int], shards: int, before: list[int] | None = None) -> list[int]:
    """The shard of every slot, with near-equal sums of ``sizes``.

    Slots keep the shard they had ``before``, but for those that a shard above the
    mean can spare and those of shards that are no longer there.  These go, largest
    first, to the shard that holds the least so far.
    """
    shard_of = [s if s < shards else None for s in before] if before else [None] * len(sizes)
    held = [0] * shards
    for slot, shard in enumerate(shard_of):
        if shard is not None:
            held[shard] += sizes[slot]
    order = sorted(range(len(sizes)), key=lambda slot: (-sizes[slot], slot))
    mean = sum(sizes) / shards
    for slot in order:
        shard = shard_of[slot]
        if shard is not None and sizes[slot] and held[shard] - sizes[slot] >= mean:
            held[shard] -= sizes[slot]
            shard_of[slot] = None
    slots_in = [sum(s == shard for s in shard_of) for shard in range(shards)]
    least = [(held[shard], slots_in[shard], shard) for shard in range(shards)]
    heapify(least)
    for slot in order:
        if shard_of[slot] is None:
            size, count, shard = heappop(least)
            shard_of[slot] = shard
            heappush(least, (size + sizes[slot], count + 1, shard))
    return shard_of


def save_map(spark: SparkSession, shard_of: list[int], folder: str, version: int) -> None:
    """Write a slot map as (slot, shard) under ``folder``; earlier versions stay readable."""
    slots = spark.range(len(shard_of)).coalesce(1)
    rows = slots.select(F.col("id").cast("int").alias("slot"), F.get(F.lit(shard_of), F.col("id")).alias("shard"))
    rows.write.mode("append").parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> tuple[int, list[int]]:
    """A version of the slot map (the newest by default): its number and the shard of every slot."""
    rows = spark.read.schema("slot int, shard int, version int").parquet(folder)
    version = version if version is not None else rows.agg(F.max("version")).first()[0]
    return version, [r["shard"] for r in rows.where(F.col("version") == version).orderBy("slot").collect()]


def in_slots(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, size (bytes of the text and 1), text_crc32 and slot, stored for further use."""
    key, text = F.col(id_col), F.coalesce(text_col, F.lit(""))
    return stored(docs.select(
        key.alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), slot_of(key, text, slots).alias("slot"),
    ), "slots")


def slot_sizes(rows: DataFrame, slots: int = SLOTS) -> list[int]:
    """The bytes in every slot."""
    found = {r["slot"]: r["bytes"] for r in rows.groupBy("slot").agg(F.sum("size").alias("bytes")).collect()}
    return [found.get(slot, 0) for slot in range(slots)]


def placed(rows: DataFrame, shard_of: list[int]) -> DataFrame:
    """``rows`` with their shard and position in it, from 0 without gaps.

    Rows are numbered where they lie, task by task, and shifted by how many rows of
    the shard the tasks before hold.  So no shard ever passes through one task.
    """
    here = rows.withColumn("shard", F.get(F.lit(shard_of), F.col("slot"))).sortWithinPartitions("shard")
    here = stored(here.select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")
    ), "placed")
    counts = here.groupBy("shard", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    return here.join(counts.select("shard", "part", shift.alias("shift")), ["shard", "part"]).select(
        *rows.columns, "shard", (F.col("place") + F.col("shift")).alias("position")
    )


def sharded(
    docs: DataFrame,
    shards: int = 16,
    folder: str | None = None,
    slots: int = SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: its id, size, text_crc32, slot, shard (0 to ``shards`` - 1) and position in the shard.

    With a ``folder``, its newest slot map is edited to fit today's sizes and saved as the
    next version; a new map goes to a folder of its own.  Null texts have the size of
    empty ones.  Rows that repeat an id share its shard.  An empty table gives no rows.
    """
    spark, rows = docs.sparkSession, in_slots(docs, slots, id_col, text_col)
    version, before = read_map(spark, folder) if folder else (0, None)
    shard_of = balanced(slot_sizes(rows, slots), shards, before)
    if shard_of != before:
        save_map(spark, shard_of, folder or run_folder(spark, "slot-map"), version + 1)
    return placed(rows, shard_of).withColumnRenamed("id", id_col)
