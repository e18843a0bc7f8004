"""Intermediate tables of the corpus jobs, and joins that choose by size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrends.sources.folders import run_folder

#: Ids up to this many (some tens of MB as a hash table) are sent to every executor.
BROADCAST_IDS = 1_000_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The files outlive any executor, so a lost one costs its running tasks only.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(df: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key is (``left_anti``: is not) among the stored ``ids``.

    Few ids are broadcast after counting them, which spares wide rows a shuffle;
    more are left to the planner's own choice of join.
    """
    ids = ids.select(key)
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, how)
