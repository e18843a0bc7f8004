"""Streaming parse of raw person lines with a quarantine.

Lines land as files (Parquet rows ``line_id, value``).  Each micro-batch is
parsed once (column expressions, as in the batch job), cached, and split
into two appends: well-formed records and malformed lines with their reason.
Both outputs are partitioned by micro-batch id and written with dynamic
partition overwrite, so replaying a micro-batch after a failure replaces its
own partition instead of adding rows twice.  The checkpoint records which
files each micro-batch read, so a restart neither skips nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tabletrends.operators.records import bad_records, good_records, parse_records
from tabletrends.streaming.batches import BATCH, append_batch, with_batch

PERSON_LINE_SCHEMA = StructType(
    [StructField("line_id", LongType(), True), StructField("value", StringType(), True)]
)
RECORD_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("NAME", StringType(), True),
        StructField("AGE", IntegerType(), True),
        StructField("COUNTRY", StringType(), True),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("value", StringType(), True),
        StructField("reason", StringType(), True),
    ]
)


def start_person_parse_stream(
    spark: SparkSession,
    landing: str,
    records: str,
    quarantine: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start parsing the person lines landing in ``landing``.

    Records go to ``records``, malformed lines (``line_id, value, reason``)
    to ``quarantine``.
    """
    reader = spark.readStream.schema(PERSON_LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    parsed = parse_records(reader.parquet(landing))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_batch(good_records(batch), records, batch_id)
            append_batch(bad_records(batch), quarantine, batch_id)
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def parsed_records(spark: SparkSession, records: str) -> DataFrame:
    """``line_id, NAME, AGE, COUNTRY`` appended so far."""
    return spark.read.schema(with_batch(RECORD_SCHEMA)).parquet(records).drop(BATCH)


def quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    """``line_id, value, reason`` of the malformed lines seen so far."""
    return (
        spark.read.schema(with_batch(QUARANTINE_SCHEMA)).parquet(quarantine).drop(BATCH)
    )
