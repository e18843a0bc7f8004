"""Reading the Parquet tables the jobs start from.

Tables live as ``<folder>/<name>.parquet``.  Reading is lazy: Catalyst prunes
columns and pushes filters into the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))
