"""Word-count and text-line jobs over ``corpus_lines``.

Input: one row per line of a landed text file (``line_id``, ``file_name``,
``line_no``, ``value``, ``written_at``, ``received_at``).  Files landed twice
appear twice, as exact copies sharing ``line_id``; unless a job says it counts
each line once, copies count twice.

Tokens are split at single spaces with Java ``String.split`` rules (see
``tabletrends.functions.text``).  Counting is one hash aggregate with a
map-side partial step; the frequent-word threshold is applied after the
final aggregate and before any sort, so only the surviving words are sorted.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the input
tables registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabletrends.functions.formatting import format_count
from tabletrends.functions.text import split_tokens, utf16_length
from tabletrends.operators.aggregate import global_rank, row_count, sort_by_count
from tabletrends.operators.sketches import approx_distinct, heavy_hitters, sampled_counts
from tabletrends.operators.text import distinct_lines, tokenize, word_counts
from tabletrends.sources.folders import checkpointed, run_folder
from tabletrends.sources.tables import read_table
from tabletrends.sources.text import read_lines, write_lines

# Threshold of the frequent-words report: counts strictly above it are kept.
FREQUENT_ABOVE = 5


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, word``: one row per token occurrence, copies of lines included."""
    return tokenize(_lines(spark, data_dir), "value", keep=["line_id"])


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count`` for every token, the empty token included; no threshold."""
    return word_counts(_lines(spark, data_dir))


def frequent_words(spark: SparkSession, data_dir: str, threshold: int = FREQUENT_ABOVE) -> DataFrame:
    """``word, count`` for words seen more than ``threshold`` times; no order."""
    return word_counts(_lines(spark, data_dir), threshold=threshold)


def words_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count, rank`` for every word, in rank order (count descending, then word)."""
    counts = word_counts(_lines(spark, data_dir))
    ranked = global_rank(counts, [F.col("count").desc(), F.col("word").asc()])
    # Partitions already hold consecutive rank ranges in partition order, so a
    # sort within each partition returns every row in rank order without a shuffle.
    return ranked.select("word", "count", "rank").sortWithinPartitions("rank")


def word_count(
    spark: SparkSession, data_dir: str, output: str | None = None, threshold: int = FREQUENT_ABOVE
) -> DataFrame:
    """The word-count job: frequent words, most frequent first, saved as ``(word,count)`` lines.

    The counts are sorted once and materialized (``checkpoint``): the
    partitions then hold consecutive ranges of the order, so the saved part
    files (``output``, a new folder of this run when not given, replacing
    earlier output there) and the returned rows follow it without sorting again.
    """
    ordered = checkpointed(sort_by_count(word_counts(_lines(spark, data_dir), threshold=threshold)))
    target = output or run_folder(spark, "word_count") + "/counts"
    write_lines(ordered, target, format_count("word", "count", "file"))
    return ordered


def format_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words with their report line ``w : n`` and file line ``(w,n)``."""
    counts = frequent_words(spark, data_dir)
    return counts.select(
        "word",
        "count",
        format_count("word", "count", "report").alias("report_line"),
        format_count("word", "count", "file").alias("file_line"),
    )


def corpus_line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, length``: each line's length in UTF-16 code units, copies included."""
    return _lines(spark, data_dir).select("line_id", utf16_length("value").alias("length"))


def word_count_distinct_lines(
    spark: SparkSession, data_dir: str, threshold: int = FREQUENT_ABOVE
) -> DataFrame:
    """Frequent words over distinct lines: copies sharing a ``line_id`` count once."""
    lines = distinct_lines(_lines(spark, data_dir).select("line_id", "value"))
    return word_counts(lines, threshold=threshold)


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, word, count``: occurrences of each token in each file's rows."""
    return word_counts(_lines(spark, data_dir), by=["file_name"])


def file_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words that best set each file apart: ``file_name, rank, word, count, files_with_word, score``.

    ``score`` is the word's count in the file times ``ln((F + 1) / (files_with_word + 1))``
    for F files.  Copies of a line count once, the empty token is left out, and scores
    equal to 9 decimals rank by word.
    """
    lines = distinct_lines(_lines(spark, data_dir).select("line_id", "file_name", "value"))
    counts = word_counts(lines, by=["file_name"]).where("word != ''")
    spread = counts.groupBy("word").agg(F.count("*").alias("files_with_word"))
    files = _lines(spark, data_dir).agg(F.count_distinct("file_name")).scalar()
    rarity = F.log((files + 1) / (F.col("files_with_word") + 1))
    scored = counts.join(spread, "word").withColumn("score", F.col("count") * rarity)
    best = Window.partitionBy("file_name").orderBy(F.round("score", 9).desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= n)
    return ranked.select("file_name", "rank", "word", "count", "files_with_word", "score")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: estimated number of distinct tokens (HyperLogLog++, 1% standard error)."""
    tokens = tokenize(_lines(spark, data_dir))
    return approx_distinct(tokens, "word", rsd=0.01, out="distinct_words")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy hitters: every word with at least 0.1% of all tokens, estimates within 0.05%."""
    tokens = tokenize(_lines(spark, data_dir))
    return heavy_hitters(tokens, "word", report_share=0.001, error_share=0.0005)


def word_count_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Word frequencies estimated from a ``fraction`` sample of lines, scaled to the whole corpus.

    ``word, sample_count, estimated_count, std_error``.
    """
    lines = _lines(spark, data_dir).select(split_tokens("value").alias("tokens"))
    return sampled_counts(lines, fraction, seed)


def write_lines_twice(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write ``lines.value`` as text to ``path`` twice and read the folder back.

    The second write replaces the first, so the folder holds each row once.
    """
    write_lines(lines, path, "value")
    write_lines(lines, path, "value")
    return read_lines(spark, path, line_sep="\n")


def text_sink(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Save every ``person_lines`` value as a text line, save again to the same folder, read back."""
    lines = read_table(spark, data_dir, "person_lines").select("value")
    target = output or run_folder(spark, "text_sink") + "/lines"
    return write_lines_twice(spark, lines, target)


# Input tables of the row-count report, in report order.
PROJECT_TABLES = (
    "corpus_lines",
    "person_lines",
    "people",
    "communes",
    "population_wide",
    "population_release",
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``table_name, row_count`` for each input table, copies included.

    Parquet keeps row counts in its footers, so each count reads no data pages.
    """
    counts = [
        row_count(read_table(spark, data_dir, name), "row_count").select(F.lit(name).alias("table_name"), "row_count")
        for name in PROJECT_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


# ------------------------------------------------------- DuckDB statements

# Tokens of every row: Java split(" ") rules, as a DuckDB list per line.
_TOKEN_STEPS = """
tokens AS (
    SELECT line_id, file_name, unnest(
        CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
             ELSE string_split(rtrim(value, ' '), ' ') END) AS word
    FROM corpus_lines
),
counts AS (SELECT word, count(*) AS count FROM tokens GROUP BY word)
"""

TOKENIZE_LINES_SQL = "WITH" + _TOKEN_STEPS + "SELECT line_id, word FROM tokens"

WORD_FREQUENCIES_SQL = "WITH" + _TOKEN_STEPS + "SELECT word, count FROM counts"

FREQUENT_WORDS_SQL = "WITH" + _TOKEN_STEPS + "SELECT word, count FROM counts WHERE count > 5"

WORD_COUNT_SQL = FREQUENT_WORDS_SQL

WORDS_BY_COUNT_SQL = (
    "WITH" + _TOKEN_STEPS + "SELECT word, count, "
    "row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM counts ORDER BY rank"
)

FORMAT_WORD_COUNTS_SQL = (
    "WITH" + _TOKEN_STEPS + "SELECT word, count, word || ' : ' || count AS report_line, "
    "'(' || word || ',' || count || ')' AS file_line FROM counts WHERE count > 5"
)

CORPUS_LINE_LENGTHS_SQL = """
SELECT line_id,
       CAST(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))
            AS INTEGER) AS length
FROM corpus_lines
"""

WORD_COUNT_DISTINCT_LINES_SQL = """
WITH lines AS (SELECT DISTINCT line_id, value FROM corpus_lines),
tokens AS (
    SELECT unnest(
        CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
             ELSE string_split(rtrim(value, ' '), ' ') END) AS word
    FROM lines
)
SELECT word, count(*) AS count FROM tokens GROUP BY word HAVING count(*) > 5
"""

WORD_COUNT_PER_FILE_SQL = (
    "WITH" + _TOKEN_STEPS + "SELECT file_name, word, count(*) AS count FROM tokens "
    "GROUP BY file_name, word"
)

FILE_KEYWORDS_SQL = (
    "WITH" + _TOKEN_STEPS.replace("FROM corpus_lines", "FROM (SELECT DISTINCT line_id, file_name, value FROM corpus_lines)")
    + """,
in_file AS (SELECT file_name, word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY file_name, word),
scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS files_with_word,
           count * ln(((SELECT count(DISTINCT file_name) FROM corpus_lines) + 1)
                      / (count(*) OVER (PARTITION BY word) + 1)) AS score
    FROM in_file
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 9) DESC, word) AS rank FROM scored
)
SELECT file_name, rank, word, count, files_with_word, score FROM ranked WHERE rank <= 10
"""
)

TABLE_ROW_COUNTS_SQL = """
SELECT 'corpus_lines' AS table_name, count(*) AS row_count FROM corpus_lines
UNION ALL SELECT 'person_lines', count(*) FROM person_lines
UNION ALL SELECT 'people', count(*) FROM people
UNION ALL SELECT 'communes', count(*) FROM communes
UNION ALL SELECT 'population_wide', count(*) FROM population_wide
UNION ALL SELECT 'population_release', count(*) FROM population_release
"""

TEXT_SINK_SQL = "SELECT value FROM person_lines"

TEXT_SCAN_SQL = "SELECT value FROM corpus_lines"

# The distinct tokens and their exact counts, for checking the sketches.
EXACT_DISTINCT_WORDS_SQL = "WITH" + _TOKEN_STEPS + "SELECT count(*) AS distinct_words FROM counts"
