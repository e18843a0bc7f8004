"""How late the files of the word-count stream land, and which lines are too late for its windows.

Lines arrive as in ``tabletrends.streaming.word_counts``.  Every line counts once.
Each micro-batch appends the new lines' counts per landing (one file landing at one
time) and lists the late lines, so a restart goes on where the last batch ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabletrends.streaming.batches import BATCH, append_batch
from tabletrends.streaming.word_counts import landed_late, read_landed_lines

LANDINGS = "received_on date, file_name string, written_at timestamp, received_at timestamp, late boolean, lines long"
LATE_LINES = "received_on date, line_id long"


def utc_day(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def start_landing_delay_stream(
    spark: SparkSession,
    landing: str,
    landings: str,
    late_lines: str,
    checkpoint: str,
    *,
    late_after: str = "6 hours",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start recording what has landed in ``landing``, then stop.

    Counts go to ``landings``, lines that landed more than ``late_after`` after they
    were written to ``late_lines``.  The state holds every line id seen; large streams
    need the RocksDB state store.
    """
    lines = read_landed_lines(spark, landing, max_files_per_trigger).dropDuplicates(["line_id"])
    new = lines.select(
        utc_day(F.col("received_at")).alias("received_on"), "file_name", "written_at", "received_at",
        landed_late(late_after).alias("late"), "line_id",
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            landed = batch.groupBy("received_on", "file_name", "written_at", "received_at", "late")
            append_batch(landed.agg(F.count("*").alias("lines")), landings, batch_id)
            append_batch(batch.where("late").select("received_on", "line_id"), late_lines, batch_id)
        finally:
            batch.unpersist()

    return (
        new.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landing_delays(spark: SparkSession, landings: str) -> DataFrame:
    """Per UTC day: landed files, their delays in seconds, distinct lines and late ones."""
    rows = spark.read.schema(f"{LANDINGS}, {BATCH} long").parquet(landings)
    once = rows.groupBy("received_on", "file_name", "written_at", "received_at", "late").agg(
        F.sum("lines").alias("lines")
    )
    delay = (F.unix_micros("received_at") - F.unix_micros("written_at")) / 1e6
    return once.groupBy("received_on").agg(
        F.count("*").alias("files"),
        F.min(delay).alias("min_delay"),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("late"), F.col("lines")).otherwise(0)).alias("late_lines"),
    )


def late_lines(spark: SparkSession, path: str) -> DataFrame:
    """``received_on, line_id`` of every late line."""
    return spark.read.schema(f"{LATE_LINES}, {BATCH} long").parquet(path).drop(BATCH)


LANDING_DELAYS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM corpus_lines),
landings AS (
    SELECT file_name, written_at, received_at, count(DISTINCT line_id) AS lines,
           CAST(epoch_us(received_at) - epoch_us(written_at) AS DOUBLE) / 1e6 AS delay
    FROM lines GROUP BY ALL
)
SELECT CAST(received_at AS DATE) AS received_on, count(*) AS files, min(delay) AS min_delay,
       avg(delay) AS mean_delay, max(delay) AS max_delay, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(coalesce(sum(lines) FILTER (delay > 6 * 3600), 0) AS BIGINT) AS late_lines
FROM landings GROUP BY 1
"""
