"""Result tables of streaming jobs, with one partition per micro-batch.

A batch writes only its own partition, so a replay of a half-written batch replaces
that batch alone and earlier results are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def with_batch(schema: StructType) -> StructType:
    """``schema`` with the column that partitions the table."""
    return StructType([*schema.fields, StructField(BATCH, LongType(), True)])


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch to its partition."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )
