"""Neighbouring words of the text lines: fixed expressions, and a search for phrases.

Lines that landed twice count once.  Each ``*_SQL`` constant states the same result in
DuckDB SQL over the input table registered as a view under its name; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrends.operators.postings import add_lines, find_phrases, words_of
from tabletrends.operators.text import distinct_lines
from tabletrends.sources.folders import run_folder
from tabletrends.sources.tables import read_table


def pair_counts(lines: DataFrame) -> DataFrame:
    """``first_word, second_word, count`` for every two neighbouring words of a line."""
    words = distinct_lines(lines.select("line_id", "value")).select(words_of("value").alias("words"))
    both = words.select(F.inline(F.arrays_zip("words", F.slice("words", 2, F.size("words"))))).toDF("first_word", "second_word")
    return both.where("second_word is not null").groupBy("first_word", "second_word").agg(F.count("*").alias("count"))


def log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """How unlikely it is that two words meet ``both`` times by chance (log-likelihood ratio).

    ``first`` and ``second`` count the pairs with the same first and second word.
    """
    def part(seen: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column.cast("double") / total
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return 2 * (
        part(both, first, second) + part(first - both, first, total - second)
        + part(second - both, total - first, second) + part(total - first - second + both, total - first, total - second)
    )


def word_collocations(
    spark: SparkSession, data_dir: str, min_score: float = 10.83, above: int = 5
) -> DataFrame:
    """Neighbours that meet more often than chance explains: ``first_word, second_word, count,
    first_count, second_count, score``.

    Pairs seen more than ``above`` times, more often than expected, with a log-likelihood
    ratio of ``min_score`` (10.83: one in a thousand by chance) or more.
    """
    path = run_folder(spark, "word_collocations")
    pair_counts(read_table(spark, data_dir, "corpus_lines")).write.parquet(path)
    counts = spark.read.schema("first_word string, second_word string, count long").parquet(path)
    total = F.lit(counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0])
    frequent = counts.where(F.col("count") > above)  # before the joins, so rare pairs are never joined
    for side in ("first", "second"):
        sums = counts.groupBy(f"{side}_word").agg(F.sum("count").alias(f"{side}_count"))
        frequent = frequent.join(sums, f"{side}_word")
    whole = lambda c: c.cast("decimal(18,0)")
    often = whole(F.col("count")) * whole(total) > whole(F.col("first_count")) * whole(F.col("second_count"))
    score = log_likelihood(F.col("count"), F.col("first_count"), F.col("second_count"), total)
    return frequent.where(often).select(
        "first_word", "second_word", "count", "first_count", "second_count", score.alias("score")
    ).where(F.col("score") >= min_score)


def corpus_phrase_search(
    spark: SparkSession, data_dir: str, phrases: Iterable[str] | None = None, index: str | None = None
) -> DataFrame:
    """Lines that hold given phrases: ``phrase, line_id, file_name, line_no, occurrences``.

    The lines are added to the index at ``index`` (a new folder of this run when not
    given), which ``operators.postings`` extends and searches without the lines.  Without
    ``phrases``, the ten most frequent pairs of neighbouring words are looked up.
    """
    lines, path = read_table(spark, data_dir, "corpus_lines"), index or run_folder(spark, "corpus_phrase_search")
    add_lines(lines, path)
    if phrases is None:
        top = pair_counts(lines).orderBy(F.desc("count"), "first_word", "second_word").limit(10)
        phrases = [f"{r['first_word']} {r['second_word']}" for r in top.collect()]
    return find_phrases(spark, path, phrases)


# ------------------------------------------------------- DuckDB statements

_PAIRS = """
WITH lines AS (
    SELECT line_id, file_name, line_no, list_filter(string_split(value, ' '), lambda w: w <> '') AS words
    FROM (SELECT DISTINCT * FROM corpus_lines)
),
pairs AS (
    SELECT line_id, file_name, line_no, unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
    FROM lines WHERE len(words) > 1
),
counts AS (SELECT first_word, second_word, count(*) AS count FROM pairs GROUP BY ALL)"""

_PART = "CASE WHEN {0} > 0 THEN {0} * ln({0} / (CAST({1} AS DOUBLE) * {2} / n)) ELSE 0 END"
_PARTS = " + ".join(_PART.format(*cell) for cell in (
    ("count", "first_count", "second_count"),
    ("(first_count - count)", "first_count", "(n - second_count)"),
    ("(second_count - count)", "(n - first_count)", "second_count"),
    ("(n - first_count - second_count + count)", "(n - first_count)", "(n - second_count)"),
))

WORD_COLLOCATIONS_SQL = _PAIRS + f""",
sums AS (
    SELECT *, CAST(sum(count) OVER (PARTITION BY first_word) AS BIGINT) AS first_count,
           CAST(sum(count) OVER (PARTITION BY second_word) AS BIGINT) AS second_count,
           CAST(sum(count) OVER () AS BIGINT) AS n
    FROM counts
),
scored AS (SELECT *, 2 * ({_PARTS}) AS score FROM sums WHERE count > 5 AND count * n > first_count * second_count)
SELECT first_word, second_word, count, first_count, second_count, score FROM scored WHERE score >= 10.83
"""

CORPUS_PHRASE_SEARCH_SQL = _PAIRS + """,
wanted AS (SELECT * FROM counts ORDER BY count DESC, first_word, second_word LIMIT 10)
SELECT first_word || ' ' || second_word AS phrase, line_id, file_name, line_no, count(*) AS occurrences
FROM pairs SEMI JOIN wanted USING (first_word, second_word) GROUP BY ALL
"""
