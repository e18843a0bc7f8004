"""A stored word index over text lines that finds phrases and grows as files land.

The index holds one row per word occurrence, in folders by a hash of the word, so a
search reads only the folders and row groups of its own words.  Adding lines appends
files; lines added twice are found once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrends.functions.text import split_tokens

BUCKETS = 64
_OCCURRENCES = "word string, line_id long, file_name string, line_no long, place int, bucket int"


def words_of(value: str) -> Column:
    """The words of a line without the empty ones between double spaces."""
    return F.array_remove(split_tokens(value), "")


def _bucket(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def add_lines(lines: DataFrame, path: str) -> None:
    """Add ``line_id, file_name, line_no, value`` rows to the index at ``path``, which may be new."""
    words = lines.select("line_id", "file_name", "line_no", F.posexplode(words_of("value")).alias("place", "word"))
    words = words.withColumn("bucket", _bucket("word"))
    # Rebalanced folders are split by size, so no task sorts more because lines or a word's places grow.
    ordered = words.hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket", "word", "line_id")
    ordered.write.mode("append").partitionBy("bucket").parquet(path)


def find_phrases(spark: SparkSession, path: str, phrases: Iterable[str]) -> DataFrame:
    """``phrase, line_id, file_name, line_no, occurrences``: the indexed lines that hold each phrase.

    A phrase is one or more words that follow one another directly; case and punctuation
    matter, the number of spaces does not.  Overlapping occurrences all count.
    """
    split = {tuple(word for word in phrase.split(" ") if word) for phrase in phrases}
    rows = [(" ".join(words), len(words), k, word) for words in sorted(split) for k, word in enumerate(words)]
    wanted = spark.createDataFrame(rows, "phrase string, size int, at int, word string")
    folders = [r[0] for r in wanted.select(_bucket("word")).distinct().collect()]
    stored = spark.read.schema(_OCCURRENCES).parquet(path)
    stored = stored.where(F.col("bucket").isin(folders) & F.col("word").isin(sorted({row[3] for row in rows})))
    # The phrases come from the caller's list, so they fit every task.
    hits = stored.join(F.broadcast(wanted), "word")
    line = ["phrase", "line_id", "file_name", "line_no"]
    starts = hits.groupBy(*line, "size", (F.col("place") - F.col("at")).alias("start")).agg(F.count_distinct("at").alias("n"))
    return starts.where("n = size").groupBy(*line).agg(F.count("*").alias("occurrences"))
