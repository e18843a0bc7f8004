"""Hours to count again after files landed late.

Hourly word counts leave out lines that land long after they were written.  This job
finds the hours that lack such lines and counts only those again, so a finished result
is corrected without counting the whole corpus.

``LATE_FILE_REPLAY_SQL`` states the same result in DuckDB SQL over the input table
registered as a view under its name; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrends.functions.text import split_tokens
from tabletrends.operators.text import distinct_lines, tokenize
from tabletrends.sources.folders import run_folder
from tabletrends.sources.tables import read_table
from tabletrends.streaming.word_counts import landed_late

COUNTS = "hour timestamp, word string, count long"


def utc_hour(moment: str) -> Column:
    """Start of the UTC hour of a moment, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(moment) / 3600) * 3600)


def lacking_hours(lines: DataFrame, late_after: str = "6 hours") -> DataFrame:
    """``file_name, hour, late_lines, late_words``: lines that landed more than ``late_after`` late.

    Late lines without any token lack nowhere and are left out.
    """
    late = distinct_lines(lines.where(landed_late(late_after)).select("line_id", "file_name", "written_at", "value"))
    sized = late.select("file_name", utc_hour("written_at").alias("hour"), F.size(split_tokens("value")).alias("words"))
    return sized.where("words > 0").groupBy("file_name", "hour").agg(
        F.count("*").alias("late_lines"), F.sum("words").alias("late_words")
    )


def counts_of_hours(lines: DataFrame, hours: DataFrame) -> DataFrame:
    """``hour, word, count`` over all lines of the given hours, late or not; each line counts once."""
    dated = lines.select("line_id", utc_hour("written_at").alias("hour"), "value")
    # The hours come first: only their lines are shuffled and counted.
    affected = distinct_lines(dated.join(hours.select("hour").distinct(), "hour", "left_semi"))
    return tokenize(affected, "value", keep=["hour"]).groupBy("hour", "word").agg(F.count("*").alias("count"))


def with_corrections(counts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Hourly ``counts`` in which the hours of ``corrections`` are replaced whole."""
    kept = counts.join(corrections.select("hour").distinct(), "hour", "left_anti")
    return kept.select("hour", "word", "count").unionByName(corrections)


def late_file_replay(
    spark: SparkSession, data_dir: str, late_after: str = "6 hours", output: str | None = None
) -> DataFrame:
    """Which file lacks in which hour: ``file_name, hour, late_lines, late_words, hour_words``.

    The corrected counts of these hours are written to ``output`` (a new folder of this
    run when not given) for ``with_corrections``; ``hour_words`` is their sum per hour.
    """
    lines = read_table(spark, data_dir, "corpus_lines")
    folder = output or run_folder(spark, "late_file_replay")
    lacking_hours(lines, late_after).write.parquet(f"{folder}/lacking")
    lacking = spark.read.parquet(f"{folder}/lacking")
    counts_of_hours(lines, lacking).write.parquet(f"{folder}/counts")
    totals = spark.read.schema(COUNTS).parquet(f"{folder}/counts").groupBy("hour").agg(F.sum("count").alias("hour_words"))
    return lacking.join(totals, "hour").select("file_name", "hour", "late_lines", "late_words", "hour_words")


LATE_FILE_REPLAY_SQL = """
WITH sized AS (
    SELECT *, date_trunc('hour', written_at) AS hour,
           CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN 0
                ELSE len(string_split(rtrim(value, ' '), ' ')) END AS words
    FROM (SELECT DISTINCT * FROM corpus_lines)
),
totals AS (SELECT hour, CAST(sum(words) AS BIGINT) AS hour_words FROM sized GROUP BY hour)
SELECT file_name, hour, count(*) AS late_lines, CAST(sum(words) AS BIGINT) AS late_words, hour_words
FROM sized JOIN totals USING (hour)
WHERE received_at > written_at + INTERVAL 6 HOURS AND words > 0
GROUP BY file_name, hour, hour_words
"""
