"""Streaming word counts over landed text lines.

Lines arrive as files in a landing folder (Parquet rows with the
``corpus_lines`` columns), in the order the files landed.  Two jobs:

* ``start_word_count_stream`` keeps the running count of every word over
  distinct lines, each ``line_id`` once however late it lands.
* ``start_windowed_word_count_stream`` counts words per hour of file writing
  time and leaves out lines that landed more than ``lateness`` after they were
  written.  The watermark on ``written_at`` only bounds the state.

Every micro-batch appends the counts that it changed.  Counts only grow, so the
largest one of a word is its latest.

Progress lives in the checkpoint folder: after a stop, a restart resumes at
the first unfinished micro-batch, and replaying a micro-batch rewrites the
same rows, so no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tabletrends.operators.aggregate import having_above
from tabletrends.operators.text import tokenize
from tabletrends.streaming.batches import BATCH, append_batch, with_batch

# Columns of a landed text line.
LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("value", StringType(), True),
        StructField("written_at", TimestampType(), True),
        StructField("received_at", TimestampType(), True),
    ]
)

COUNT_SCHEMA = StructType(
    [StructField("word", StringType(), True), StructField("count", LongType(), True)]
)

WINDOW_COUNT_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("word", StringType(), True),
        StructField("count", LongType(), True),
    ]
)


def read_landed_lines(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the lines of the files landing in ``landing`` (oldest files first)."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def landed_late(after: str) -> Column:
    """Whether a line landed more than ``after`` (such as ``6 hours``) after it was written."""
    return F.col("received_at") > F.col("written_at") + F.expr(f"INTERVAL {after}")


def _latest(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The largest count of each key that any micro-batch wrote."""
    keys = [name for name in schema.names if name != "count"]
    rows = spark.read.schema(with_batch(schema)).parquet(table)
    return rows.groupBy(*keys).agg(F.max("count").alias("count"))


def _start(
    frame: DataFrame, table: str, checkpoint: str, available_now: bool, processing_time: str | None
) -> StreamingQuery:
    empty = frame.sparkSession.createDataFrame([], with_batch(frame.schema))
    empty.write.mode("ignore").partitionBy(BATCH).parquet(table)  # readable before the first batch
    writer = (
        frame.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: append_batch(batch, table, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_word_count_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start counting words over distinct lines; ``table`` holds every word's running count.

    Every ``line_id`` counts once, however late it or a copy of it lands, so the
    state holds every id seen; large streams need the RocksDB state store.
    With ``available_now`` the query processes what has landed
    and stops; otherwise it keeps running.
    """
    lines = read_landed_lines(spark, landing, max_files_per_trigger)
    distinct = lines.dropDuplicates(["line_id"])
    counts = tokenize(distinct.select("value")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    return _start(counts, table, checkpoint, available_now, processing_time)


def word_count_table(spark: SparkSession, table: str, threshold: int | None = 5) -> DataFrame:
    """Latest ``word, count``, only counts above ``threshold`` (None keeps all)."""
    counts = _latest(spark, table, COUNT_SCHEMA)
    return counts if threshold is None else having_above(counts, threshold)


def start_windowed_word_count_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    *,
    window: str = "1 hour",
    lateness: str = "6 hours",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start counting words per ``window`` of writing time; ``table`` holds ``window_start,
    window_end, word, count``.

    Lines that landed more than ``lateness`` after they were written are left out,
    however the files fall into micro-batches, if files are read in landing order;
    copies of a line count once.
    """
    lines = read_landed_lines(spark, landing, max_files_per_trigger)
    timely = lines.where(~landed_late(lateness)).withWatermark("written_at", lateness).dropDuplicatesWithinWatermark(["line_id"])
    tokens = tokenize(timely.select("written_at", "value"), keep=["written_at"])
    counts = tokens.groupBy(F.window("written_at", window).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    rows = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )

    return _start(rows, table, checkpoint, available_now, processing_time)


def windowed_word_count_table(spark: SparkSession, table: str) -> DataFrame:
    """``window_start, window_end, word, count`` from the windowed result table."""
    return _latest(spark, table, WINDOW_COUNT_SCHEMA)
