"""Plain text files: one row per line in, one line per row out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tabletrends.functions.columns import col


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read a text file or folder of text files as ``value string``, one row per line.

    By default ``\\n``, ``\\r\\n`` and ``\\r`` all end lines; ``line_sep``
    names the only separator instead (``"\\n"`` for files this library wrote).
    Separators are not kept; blank and space-only lines are kept as rows.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    return reader.text(path)


def write_lines(df: DataFrame, path: str, line: str | Column = "value") -> None:
    """Write one text line per row of ``df`` to folder ``path``.

    Earlier output at ``path`` is replaced (Spark's overwrite save mode), so
    rerunning a job leaves exactly one copy of its output.  The number and
    names of the part files are up to Spark.
    """
    df.select(col(line).cast("string").alias("value")).write.mode("overwrite").text(path)
