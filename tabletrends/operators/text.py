"""Word tokens and word counts over text lines.

Tokenizing is a ``Generate`` over the line column; counting is a hash
aggregate whose partial step absorbs the Zipf skew of common words (each
partition ships one row per distinct word, not one per occurrence).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrends.functions.columns import col
from tabletrends.functions.text import split_tokens
from tabletrends.operators.aggregate import count_by, having_above


def tokenize(df: DataFrame, value: str = "value", keep: Sequence[str] = (), out: str = "word") -> DataFrame:
    """One row per token occurrence: ``keep..., word``.

    Tokens follow Java's ``split(" ")`` (see ``functions.text.split_tokens``):
    case, punctuation, tabs and Unicode form are kept.
    """
    return df.select(*[col(k) for k in keep], F.explode(split_tokens(value)).alias(out))


def distinct_lines(df: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per line id, for inputs where rows sharing an id are exact copies.

    Under that promise one row per id is the same as one row per distinct
    row, which Spark computes with a hash aggregate on the grouping keys
    alone (no sort, copies collapsed on the map side).
    """
    if key not in df.columns:
        raise ValueError(f"no column {key!r}")
    return df.distinct()


def word_counts(
    lines: DataFrame, value: str = "value", by: Sequence[str] = (), threshold: int | None = None
) -> DataFrame:
    """``by..., word, count``: occurrences of every token, optionally only counts above ``threshold``."""
    tokens = tokenize(lines, value, keep=by)
    counts = count_by(tokens, [*by, "word"])
    return counts if threshold is None else having_above(counts, threshold)
