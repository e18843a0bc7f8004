"""Record schemas and binding rows to them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# The person record: field names, order and types.
PERSON_SCHEMA = StructType(
    [
        StructField("NAME", StringType(), True),
        StructField("AGE", IntegerType(), True),
        StructField("COUNTRY", StringType(), True),
    ]
)


def typed_table(
    spark: SparkSession, rows: Iterable | DataFrame, schema: StructType | str
) -> DataFrame:
    """Bind rows to a declared schema, keeping its column order and types.

    A DataFrame is bound with ``DataFrame.to``, which matches columns by name,
    reorders them, casts safely and drops extra columns, all without leaving
    the JVM.  Other rows (a local list) become a DataFrame with that schema.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if isinstance(rows, DataFrame):
        return rows.to(schema)
    return spark.createDataFrame(list(rows), schema)
