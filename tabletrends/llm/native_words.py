"""Words of texts as arrays, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII characters that are neither letters nor digits; all others belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def words_of(text: Column) -> Column:
    """The lower-cased words of a text in order; null has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def runs(words: Column, length: int) -> Column:
    """A hash of the ``length`` words from each word on; shorter at the end of the text."""
    return F.transform(
        words, lambda word, at: F.xxhash64(word, *(F.get(words, at + k) for k in range(1, length)))
    )
