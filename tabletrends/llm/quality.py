"""Quality rules: word statistics and compression bands.

Zstandard reaches a typical ratio (compressed / plain bytes) on prose.  Text
that compresses much better repeats itself; text that hardly compresses is
noise such as keys or encoded data.  Both are judged on the whole document and
on fixed chunks, since a long document can hide a bad half, with limits that
depend on the length because short texts compress worse.  Letters that take two bytes,
such as Greek or Cyrillic ones, are compressed as one, so all alphabets have one band.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabletrends.llm.words import SPACES, Tokenizer, byte_set, windows

#: (shortest length in bytes, lowest ratio, highest ratio), longest band first: the range
#: of good prose of that length with a margin of some hundredths.
BANDS = (
    (16384, 0.38, 0.52),
    (8192, 0.39, 0.52),
    (4096, 0.41, 0.55),
    (2048, 0.43, 0.59),
    (1024, 0.45, 0.64),
    (512, 0.48, 0.73),
    (256, 0.52, 0.80),
    (0, 0.0, 99.0),
)
CHUNK_BYTES = 4096
#: Share of a document's chunks that may lie outside their band.
BAD_CHUNKS = 0.2
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, bad_chunks double, kept boolean"
)

_tokenizer = Tokenizer()
_symbol = byte_set(SYMBOLS)
#: Bytes that begin a character of a word: not a separator, not a continuation byte.
_letter = ~byte_set(SPACES) & ((np.arange(256) & 0xC0) != 0x80)


def one_byte_letters(text: bytes) -> bytes:
    """UTF-8 text with every two-byte character as a single byte, which keeps an alphabet's letters apart."""
    if text.isascii():
        return text
    raw = np.frombuffer(text, np.uint8)
    leads = np.flatnonzero((raw >= 0xC0) & (raw < 0xE0))
    out, keep = raw.copy(), np.ones(len(raw), bool)
    out[leads + 1] = 0x80 | (raw[leads] & 1) << 6 | raw[leads + 1] & 0x3F
    keep[leads] = False
    return out[keep].tobytes()


def outside_band(ratio: float, length: int, bands=BANDS) -> bool:
    """Whether text of this length compresses too well or too badly."""
    low, high = next((low, high) for least, low, high in bands if length >= least)
    return not low <= ratio <= high


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur at least twice in the text."""
    if len(hashes) <= size:
        return 0
    _, which, counts = np.unique(windows(hashes, size), return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(hashes), bool)
    for k in range(size):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def duplicate_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def measure(text: bytes | None, compress=None, bands=BANDS) -> tuple:
    """The values of ``FIELDS`` for one text; null counts as empty."""
    text = text or b""
    compress = compress or zstandard.ZstdCompressor(level=1).compress
    raw = np.frombuffer(text, np.uint8)
    hashes = _tokenizer.hashes(text)
    n_words, repeated = len(hashes), repeated_words(hashes)
    failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
    letters = one_byte_letters(text)
    ratio = len(compress(letters)) / len(letters) if letters else 0.0
    chunks = [letters[at : at + CHUNK_BYTES] for at in range(0, len(letters), CHUNK_BYTES)]
    bad = sum(outside_band(len(compress(c)) / len(c), len(c), bands) for c in chunks)
    bad_share = bad / len(chunks) if chunks else 0.0
    kept = not failed and not outside_band(ratio, len(letters), bands) and bad_share <= BAD_CHUNKS
    return (
        n_words, int(np.count_nonzero(_letter[raw])), int(np.count_nonzero(_symbol[raw])),
        duplicate_lines(text), repeated, failed, ratio, bad_share, kept,
    )


def quality(text: Column, bands=BANDS) -> Column:
    """Struct of ``FIELDS`` for a text column; works row by row, with no shuffle.

    Null and empty texts have no words and are not kept.  Repeated rows are
    judged alike.
    """

    @F.pandas_udf(FIELDS)
    def measured(texts: pd.Series) -> pd.DataFrame:
        compress = zstandard.ZstdCompressor(level=1).compress
        names = [field.split()[0] for field in FIELDS.split(", ")]
        return pd.DataFrame([measure(t, compress, bands) for t in texts], columns=names)

    return measured(text.cast("binary"))
