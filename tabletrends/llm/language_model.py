"""Language-model scores: context-tree weighting over bytes, and a word-count baseline.

Each byte of a text is coded as eight yes/no decisions.  Every decision has a
Krichevsky-Trofimov estimate in the context of no, one, and up to ``DEPTH`` earlier
bytes, and context-tree weighting mixes them by how well each predicted the whole
training text.  All of this depends on counts only.  Spark counts every byte with its
context and deals the counts by the last three bytes, so that a task holds all longer
contexts of the ones it gets; only sums for contexts of two bytes leave it.

The most frequent bytes in context have their score looked up in every task, as do the
most frequent words of the baseline; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrends.llm.stored import stored
from tabletrends.llm.words import SPACES, Tokenizer

#: Earlier bytes that the deepest context holds; with the next byte they fit one long.
DEPTH = 6
#: Earlier bytes by which counts are dealt to tasks; the contexts up to the one before are shared.
DEALT = 3
#: Words, and bytes in context, whose counts or scores every task holds; all others are joined.
COMMON_WORDS = 200_000
COMMON_BYTES = 2_000_000
#: Stands for the end of a text among the word hashes.
END = np.uint64(0)
#: Log-probabilities are summed as whole numbers of this size, so that no order matters.
UNIT = 1e-7
_FLUSH = 1 << 22
_CHUNK = 1 << 19
#: Texts scored together at most; their places fit one byte.
_TEXTS = 256


def bytes_in_context(text: bytes | None) -> np.ndarray:
    """Each byte of the text below the ``DEPTH`` before it, the nearest of them highest, as one number.

    Words are lower-cased and end with one space; NUL stands before and after the text.
    """
    spaced = b" ".join([*(text or b"").lower().split(), b"\0"])
    raw = np.frombuffer(bytes(DEPTH) + spaced, np.uint8).astype(np.int64)
    found = np.zeros(len(spaced), np.int64)
    for k in [*range(DEPTH - 1, -1, -1), DEPTH]:
        found = (found << 8) | raw[k : k + len(spaced)]
    return found


def summed(keys: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """The distinct keys and the sums of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return [keys[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in counts)]


def _counted(batches: Iterator[pd.DataFrame], of_text) -> Iterator[pd.DataFrame]:
    """(key, n, n_all) of everything ``of_text`` finds in a task's texts; ``n`` is from training texts."""
    waiting, size, totals = ([], []), 0, [np.zeros(0, np.int64)] * 3

    def flushed() -> list[np.ndarray]:
        parts = [totals]
        for learnt, some in enumerate(waiting):
            if some:
                keys, counts = np.unique(np.concatenate(some), return_counts=True)
                parts.append([keys.astype(np.int64), counts * learnt, counts])
                some.clear()
        return summed(*map(np.concatenate, zip(*parts, strict=True)))

    for batch in batches:
        for text, learnt in zip(batch["text"], batch["training"], strict=True):
            waiting[bool(learnt)].append(found := of_text(text))
            size += len(found)
            if size >= _FLUSH:
                totals, size = flushed(), 0
    totals = flushed()
    for at in range(0, len(totals[0]), 100_000):
        yield pd.DataFrame(dict(zip(("key", "n", "n_all"), (c[at : at + 100_000] for c in totals), strict=True)))


def _word_marks(text: bytes | None) -> np.ndarray:
    return np.append(Tokenizer(SPACES, lower=True).hashes(text), END)


def counts_of(texts: DataFrame, of_text) -> DataFrame:
    """(key, n, n_all) over all rows of binary ``text`` and ``training``, summed per task first."""
    parts = texts.mapInPandas(lambda batches: _counted(batches, of_text), "key long, n long, n_all long")
    return parts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all"))


# --- the byte model ---------------------------------------------------------------------


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Log of the gamma function for x > 0, to about 1e-10: Stirling's series at x + 8."""
    y = x + 8
    z = 1 / (y * y)
    series = (1 / 12 - z * (1 / 360 - z / 1260)) / y
    steps = np.prod([x + k for k in range(8)], axis=0)
    return (y - 0.5) * np.log(y) - y + 0.5 * log(2 * pi) + series - np.log(steps)


_small = np.arange(4096)
_small_logs = {shift: _log_gamma(_small + shift) for shift in (0.5, 1.0)}


def _log_gamma_of(counts: np.ndarray, shift: float) -> np.ndarray:
    """Log of the gamma function of whole numbers and a ``shift`` of 0.5 or 1."""
    logs = _small_logs[shift][np.minimum(counts, len(_small) - 1)]
    large = np.flatnonzero(counts >= len(_small))
    logs[large] = _log_gamma(counts[large] + shift)
    return logs


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones in any order."""
    return _log_gamma_of(zeros, 0.5) + _log_gamma_of(ones, 0.5) - _log_gamma_of(zeros + ones, 1.0) - log(pi)


@dataclass
class Level:
    """One decision in all contexts of one length.

    A node is the context above a byte that holds the bits decided so far, after a leading 1.
    ``weighted`` is the log-probability of the node's bits, and ``stop`` the share of it
    that needs no longer context.  ``shorter`` is the place of the node one byte shorter.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    stop: np.ndarray
    shorter: np.ndarray | None = None

    def above(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nodes with contexts one byte shorter, their counts and the sum of ``weighted`` below them."""
        nodes, self.shorter = np.unique((self.nodes >> 16 << 8) | (self.nodes & 255), return_inverse=True)
        sums = (np.bincount(self.shorter, x, len(nodes)) for x in (self.zeros, self.ones, self.weighted))
        zeros, ones, deeper = sums
        return nodes, zeros.astype(np.int64), ones.astype(np.int64), deeper


def mixed(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> Level:
    """A level whose nodes weigh their own estimate against those of longer contexts."""
    own = log_kt(zeros, ones)
    both = np.logaddexp(own, deeper)
    return Level(nodes, zeros, ones, both - log(2), np.exp(own - both))


Chances = tuple[np.ndarray, np.ndarray, np.ndarray]  # of a 1 so far, the weight left, the last estimate


def lengthened(level: Level, chances: Chances) -> Chances:
    """The chances of a level from those of the level with shorter contexts.

    A context that training never saw leaves the decision to the shorter one.
    """
    chance, left, last = (x[level.shorter] for x in chances)
    total = level.zeros + level.ones
    estimate = np.where(total > 0, (level.ones + 0.5) / (total + 1), last)
    return chance + left * level.stop * estimate, left * (1 - level.stop), estimate


def decisions(keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[list[Level], np.ndarray, np.ndarray]]:
    """For each of the eight decisions: levels from the longest context on, and each key's node and bit.

    ``keys`` are sorted and hold all contexts that end in the same ``DEALT`` bytes.
    """
    context, symbol = keys >> 8 << 8, keys & 255
    for k in range(8):
        nodes, bits = context | (symbol + 256 >> 8 - k), symbol >> 7 - k & 1
        first = np.r_[True, nodes[1:] != nodes[:-1]]
        at, starts = np.cumsum(first) - 1, np.flatnonzero(first)
        zeros, ones = (np.add.reduceat(np.where(bits == b, counts, 0), starts) for b in (0, 1))
        levels = [Level(nodes[starts], zeros, ones, log_kt(zeros, ones), np.ones(len(starts)))]
        for _ in range(DEPTH - DEALT):
            levels.append(mixed(*levels[-1].above()))
        yield levels, at, bits


def _whole_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's sorted counts in chunks that never part the contexts with the same ``DEALT`` last bytes."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= _CHUNK:
            rows = pd.concat(waiting, ignore_index=True)
            group = rows["key"].to_numpy() >> 8 * (DEPTH + 1 - DEALT)
            cut = int(np.searchsorted(group, group[-1]))
            if cut:
                yield rows[:cut]
            waiting, size = [rows[cut:]], 0
    if any(map(len, waiting)):
        yield pd.concat(waiting, ignore_index=True)


def _shared_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _whole_contexts(batches):
        for levels, _, _ in decisions(rows["key"].to_numpy(), rows["n"].to_numpy()):
            yield pd.DataFrame(dict(zip(("node", "zeros", "ones", "deeper"), levels[-1].above(), strict=True)))


def shared_chances(sums: pd.DataFrame) -> tuple[np.ndarray, Chances]:
    """The nodes of the shared contexts that tasks go on from, in order, with their chances."""
    sums = sums.sort_values("node")
    levels = [mixed(*(sums[c].to_numpy() for c in ("node", "zeros", "ones", "deeper")))]
    for _ in range(DEALT - 1):
        levels.append(mixed(*levels[-1].above()))
    levels[-1].shorter = np.zeros(len(levels[-1].nodes), int)
    chances = np.zeros(1), np.ones(1), np.full(1, 0.5)
    for level in reversed(levels):
        chances = lengthened(level, chances)
    return levels[0].nodes, chances


def byte_scores(counts: DataFrame) -> DataFrame:
    """(key, n_all, score) for every byte in context: its log10 probability in ``UNIT``.

    ``counts`` has the distinct keys and how often training has each (``n``), which may be 0.
    """
    last_bytes = F.shiftright("key", 8 * (DEPTH + 1 - DEALT))
    ordered = stored(counts, "byte-counts").repartition(last_bytes).sortWithinPartitions("key")
    sums = ordered.mapInPandas(_shared_sums, "node long, zeros long, ones long, deeper double")
    nodes, chances = shared_chances(
        sums.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "deeper"))).toPandas()
    )

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_contexts(batches):
            total = np.zeros(len(rows))
            for levels, at, bits in decisions(rows["key"].to_numpy(), rows["n"].to_numpy()):
                place = np.searchsorted(nodes, levels[-1].above()[0])
                now = tuple(x[place] for x in chances)
                for level in reversed(levels):
                    now = lengthened(level, now)
                total += np.log10(np.where(bits == 1, now[0][at], 1 - now[0][at]))
            yield rows[["key", "n_all"]].assign(score=np.round(total / UNIT).astype(np.int64))

    return ordered.mapInPandas(scored, "key long, n_all long, score long")


# --- scoring documents --------------------------------------------------------------------


def frequent(table: DataFrame, count: int) -> DataFrame:
    """The most frequent keys, ``count`` at most: all those from one frequency on.

    Frequencies are grouped into bands, a few hundred at any size, so nothing is sorted.
    """
    band = F.floor(F.log2("n_all") * 16)
    sizes = table.groupBy(band.alias("band")).agg(F.count("*").alias("n")).orderBy(F.desc("band")).collect()
    fits = [r["band"] for r, total in zip(sizes, accumulate(r["n"] for r in sizes), strict=True) if total <= count]
    return table.where(band >= fits[-1]) if fits else table.limit(0)


class Held:
    """The most frequent keys with a value each, for look-ups inside tasks."""

    def __init__(self, table: DataFrame, value: str, count: int):
        some = frequent(table, count).select("key", value).toArrow().sort_by("key")
        self.keys, self.values = some["key"].to_numpy(), some[value].to_numpy()

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the keys, 0 where none is held, and which keys are held."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        held = self.keys[at] == keys
        return np.where(held, self.values[at], 0), held


def _some_at_once(texts: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """Where each group of up to ``_TEXTS`` texts begins, and its texts; long texts make small groups."""
    first, size, some = 0, 0, []
    for k, text in enumerate(texts):
        some.append(text.as_py())
        size += len(some[-1] or b"")
        if len(some) == _TEXTS or size >= _FLUSH:
            yield first, some
            first, size, some = k + 1, 0, []
    if some:
        yield first, some


def _lists(row: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    """The values of each row as a list; ``row`` is in ascending order."""
    ends = np.searchsorted(row, np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))


@dataclass
class HeldScores:
    """Scores texts by the tables that every task holds, and lists the keys that need a join."""

    word_counts: Held
    byte_scores: Held
    below: float  # what the baseline divides by

    def of_words(self, texts: list[bytes | None]) -> list[pa.Array]:
        """Per text: tokens, known ones and base score of the held ones, and the other words."""
        marks = [_word_marks(text).view(np.int64) for text in texts]
        sizes, words, n = np.array([*map(len, marks)]), np.concatenate(marks), len(texts)
        row = np.repeat(np.arange(n), sizes)
        seen, held = self.word_counts.look_up(words)
        base = np.bincount(row[held], np.log10((seen[held] + 0.5) / self.below), n)
        known = np.bincount(row[held & (seen > 0)], minlength=n)
        return [pa.array(sizes), pa.array(known), pa.array(base), _lists(row[~held], words[~held], n)]

    def of_bytes(self, texts: list[bytes | None]) -> list[pa.Array]:
        """Per text: its length, the score of the held bytes in context, and the other ones."""
        found = [bytes_in_context(text) for text in texts]
        sizes, n = np.array([*map(len, found)]), len(texts)
        # Sorted, so that each different key of the group is looked up once.
        marks = np.concatenate(found).astype(np.uint64) << np.uint64(8) | np.repeat(np.arange(n, dtype=np.uint64), sizes)
        marks.sort()
        keys, row = (marks >> np.uint64(8)).view(np.int64), (marks & np.uint64(255)).view(np.int64)
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        times = np.diff(np.r_[first, len(keys)])
        scores, held = (np.repeat(x, times) for x in self.byte_scores.look_up(keys[first]))
        score = np.bincount(row, scores, n).astype(np.int64)  # whole numbers far below 2 ** 53
        row, keys = row[~held], keys[~held]
        order = np.argsort(row, kind="stable")
        return [pa.array(sizes), pa.array(score), _lists(row[order], keys[order], n)]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in _some_at_once(batch.column("text")):
                columns = [batch.column("id").slice(at, len(texts)), *self.of_words(texts), *self.of_bytes(texts)]
                yield pa.RecordBatch.from_arrays(columns, ["id", *PARTS])


#: What every task finds out about a text by itself.
PARTS = {
    "n_tokens": "long", "n_common": "long", "common_base": "double", "rare": "array<long>",
    "n_bytes": "long", "common_score": "long", "rare_bytes": "array<long>",
}


def language_scores(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_words: int = COMMON_WORDS,
    common_bytes: int = COMMON_BYTES,
) -> DataFrame:
    """Per document: id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    Both models learn from the rows where ``training`` holds.  Tokens are the words
    (A-Z lower-cased) and one end per text; the baseline gives a token seen c times
    among N, of V kinds, the probability (c + 0.5) / (N + 0.5 (V + 1)).  Null and
    empty texts consist of their end.  Repeated rows count, and are scored, one by one.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    learnt = texts.select("text", "training")
    words = stored(counts_of(learnt, _word_marks), "word-counts")
    n_words, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    below = n_words + 0.5 * (kinds + 1)
    scores = stored(byte_scores(counts_of(learnt, bytes_in_context)), "byte-scores")
    held = HeldScores(Held(words, "n", common_words), Held(scores, "score", common_bytes), below)
    id_type = texts.schema["id"].dataType.simpleString()
    parts = texts.select("id", "text").mapInArrow(held, ", ".join(f"{c} {t}" for c, t in {"id": id_type, **PARTS}.items()))
    parts = stored(parts.withColumn("row", F.monotonically_increasing_id()), "scores")
    seen = F.coalesce("n", F.lit(0))
    rest = parts.select("row", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("row").agg(
        F.sum(F.log10((seen + 0.5) / F.lit(below))).alias("rare_base"), F.count_if(seen > 0).alias("n_rare")
    )
    rare_scores = parts.select("row", F.explode("rare_bytes").alias("key")).join(scores, "key")
    rare_scores = rare_scores.groupBy("row").agg(F.sum("score").alias("rare_score"))
    score = (F.col("common_score") + F.coalesce("rare_score", F.lit(0))) * UNIT
    return parts.join(rest, "row", "left").join(rare_scores, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_words).cast("long").alias("train_tokens"),
        (F.col("common_base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        score.alias("score"), (score / F.col("n_bytes") * F.lit(-1 / np.log10(2).item())).alias("bits_per_byte"),
    )
