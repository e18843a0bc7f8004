"""Collocations: phrases whose words occur together far more often than apart.

Frequent words get ids in the order of their frequency, and texts become sequences of
ids.  Neighbouring ids are pairs, and a pair is a cell of a table that is split into
square tiles.  Frequent ids crowd into few tiles, which are counted as dense arrays;
the others are counted as sorted coordinates.  Frequent pairs get ids of their own, so
the sequence of those ids gives the phrases of three words as pairs again, and so on.

Ids of the most frequent keys travel with every task.  Where there are more, the rest
is joined, so that nothing depends on the size of the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletrends.llm.stored import stored
from tabletrends.operators.aggregate import global_rank

#: Characters that end a piece of text; no phrase crosses them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 5
LEAST = 100
#: Keys whose ids every task holds, the most frequent ones (some tens of MB).
HELD = 1_000_000
#: Tiles have ``EDGE`` x ``EDGE`` cells, and are dense from one pair per ``SPARSE`` cells on.
EDGE, SPARSE = 2048, 8
_FLUSH = 1 << 22
_MOST_WAITING = 1 << 23
#: Shares of a language's phrases that are sorted apart before its first ones are taken.
_SALTS = 64
_BREAK = b"\xff"  # no UTF-8 text holds this byte
_pieces = bytes.maketrans(PIECE_ENDS, b"\n" * len(PIECE_ENDS))

Lists = tuple[np.ndarray, np.ndarray]  # offsets, values


def tokens_of(text: bytes | None) -> list[bytes]:
    """The words of a text (A-Z lower-cased) with a break between its pieces."""
    return (text or b"").lower().translate(_pieces).replace(b"\n", b" " + _BREAK + b" ").split()


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(key, n) of the words in a task's texts; a key is the language, a tab and the word."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def flushed() -> Iterator[pd.DataFrame]:
        for lang, found in counts.items():
            found.pop(_BREAK, None)
            words = list(found)
            for at in range(0, len(words), 100_000):
                some = words[at : at + 100_000]
                keys = [f"{lang}\t{word.decode('utf-8', 'replace')}" for word in some]
                yield pd.DataFrame({"key": keys, "n": [found[word] for word in some]})
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            counts[lang].update(tokens_of(text))
        if sum(map(len, counts.values())) > 1_000_000:
            yield from flushed()
    yield from flushed()


# --- counting pairs ---------------------------------------------------------------------


def pairs_in(ids: np.ndarray) -> np.ndarray:
    """Every two neighbouring ids as one number; 0 where one of them is 0, and at the end."""
    ids = ids.astype(np.int64)
    pairs = np.zeros(len(ids), np.int64)
    pairs[:-1] = np.where((ids[:-1] > 0) & (ids[1:] > 0), (ids[:-1] << 32) | ids[1:], 0)
    return pairs


def tile_counts(pairs: np.ndarray) -> Lists:
    """The distinct pairs and how often each occurs, counted tile by tile."""
    left, right = pairs >> 32, pairs & 0xFFFFFFFF
    row, column = left // EDGE, right // EDGE
    # Ids are ranked by frequency, so only the first tiles can be crowded.
    near = (row < 8) & (column < 8)
    crowd = np.bincount((row * 8 + column)[near], minlength=64)
    keys, counts = [], []
    sparse = np.ones(len(pairs), bool)
    for tile in np.flatnonzero(crowd >= EDGE * EDGE // SPARSE):
        r, c = divmod(int(tile), 8)
        inside = (row == r) & (column == c)
        cells = np.bincount((left[inside] - r * EDGE) * EDGE + right[inside] - c * EDGE, minlength=EDGE * EDGE)
        used = np.flatnonzero(cells)
        keys.append(((used // EDGE + r * EDGE) << 32) | (used % EDGE + c * EDGE))
        counts.append(cells[used])
        sparse &= ~inside
    rest, times = np.unique(pairs[sparse], return_counts=True)
    return np.concatenate([*keys, rest]), np.concatenate([*counts, times])


def _merged(parts: list[Lists]) -> Lists:
    """Sums of the counts of equal keys."""
    keys, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, n) of the pairs in a task's sequences."""
    waiting: list[np.ndarray] = []
    parts: list[Lists] = []

    def counted() -> None:
        if waiting:
            parts.append(tile_counts(np.concatenate(waiting)))
            parts[:] = [_merged(parts)]
            waiting.clear()

    def flushed() -> Iterator[pa.RecordBatch]:
        for keys, counts in parts:
            for at in range(0, len(keys), 1 << 17):
                columns = [pa.array(x[at : at + (1 << 17)], pa.int64()) for x in (keys, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n"])
        parts.clear()

    for batch in batches:
        pairs = pairs_in(_lists(batch.column("ids"))[1])
        waiting.append(pairs[pairs > 0])
        if sum(map(len, waiting)) >= _FLUSH:
            counted()
        if parts and len(parts[0][0]) >= _MOST_WAITING:
            yield from flushed()
    counted()
    yield from flushed()


# --- sequences of ids -------------------------------------------------------------------


def _lists(column: pa.Array) -> Lists:
    """Offsets and values of a column of integer lists."""
    offsets = column.offsets.to_numpy()
    return offsets - offsets[0], column.flatten().to_numpy(zero_copy_only=False)


def compact(offsets: np.ndarray, ids: np.ndarray) -> Lists:
    """The same sequences with one 0 after every run of ids, and no other."""
    used = ids > 0
    keep = used | np.r_[False, used[:-1]][: len(ids)]
    return np.r_[0, np.cumsum(keep)][offsets], ids[keep]


def _sequences(offsets: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    offsets, ids = compact(offsets, ids)
    some = np.r_[True, np.diff(offsets) > 0]  # empty sequences go
    column = pa.ListArray.from_arrays(pa.array(offsets[some], pa.int32()), pa.array(ids, pa.int32()))
    return pa.RecordBatch.from_arrays([column], ["ids"])


def _open_sequences(offsets: np.ndarray, ids: np.ndarray, keys: list | np.ndarray, open_at: np.ndarray, kind) -> pa.RecordBatch:
    """Sequences with the places and keys that still need an id."""
    bounds = np.searchsorted(open_at, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    lists = [
        pa.ListArray.from_arrays(pa.array(o, pa.int32()), pa.array(v, t))
        for o, v, t in ((offsets, ids, pa.int32()), (bounds, open_at - offsets[row], pa.int32()), (bounds, keys, kind))
    ]
    return pa.RecordBatch.from_arrays(lists, ["ids", "places", "keys"])


def with_all_ids(parts: DataFrame, table: DataFrame) -> DataFrame:
    """Sequences whose open places have the ids of their keys; keys without an id stay 0."""
    parts = stored(parts.withColumn("row", F.monotonically_increasing_id()), "open-sequences")
    opened = parts.select("row", F.explode(F.arrays_zip("places", "keys")).alias("o"))
    found = opened.select("row", "o.places", F.col("o.keys").alias("key")).join(table.select("key", "id"), "key")
    found = found.groupBy("row").agg(F.collect_list(F.struct("places", "id")).alias("f"))
    rows = parts.select("row", "ids").join(found, "row", "left").select(
        "ids", *(F.coalesce(F.col(f"f.{c}").cast("array<int>"), F.array().cast("array<int>")).alias(c) for c in ("places", "id"))
    )

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (offsets, ids), (bounds, places), (_, new) = map(_lists, batch.columns)
            ids = ids.copy()
            ids[places + np.repeat(offsets[:-1], np.diff(bounds))] = new
            yield _sequences(offsets, ids)

    return rows.mapInArrow(filled, "ids array<int>")


def word_sequences(docs: DataFrame, words: DataFrame, held: int = HELD) -> DataFrame:
    """The ids of the words of every text in order, 0 for the end of a piece or text and rare words."""
    ids_of: dict[str, dict[bytes, int]] = defaultdict(dict)
    for row in words.where(F.col("id") <= held).select("key", "id").toLocalIterator():
        lang, _, word = row["key"].rpartition("\t")
        ids_of[lang][word.encode()] = row["id"]
    ids_of, more = dict(ids_of), not words.where(F.col("id") > held).isEmpty()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends, keys, places = [], [0], [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                tokens = [*tokens_of(text.as_py()), _BREAK]
                table = ids_of.get(lang, {})
                found = np.fromiter(map(table.get, tokens, (0 for _ in tokens)), np.int32, len(tokens))
                if more:
                    unknown = [k for k in np.flatnonzero(found == 0) if tokens[k] != _BREAK]
                    keys += [f"{lang}\t{tokens[k].decode('utf-8', 'replace')}" for k in unknown]
                    places.append(np.array(unknown, np.int64) + ends[-1])
                ids.append(found)
                ends.append(ends[-1] + len(found))
            offsets, flat = np.array(ends), np.concatenate([np.zeros(0, np.int32), *ids])
            if more:
                at = np.concatenate([np.zeros(0, np.int64), *places])
                yield _open_sequences(offsets, flat, keys, at, pa.string())
            else:
                yield _sequences(offsets, flat)

    if not more:
        return docs.mapInArrow(encoded, "ids array<int>")
    parts = docs.mapInArrow(encoded, "ids array<int>, places array<int>, keys array<string>")
    return with_all_ids(parts, words.where(F.col("id") > held))


def pair_sequences(sequences: DataFrame, pairs: DataFrame, held: int = HELD) -> DataFrame:
    """The ids of the pairs of every sequence in order, 0 for pairs without one."""
    table = pairs.where(F.col("id") <= held).select("key", "id").toPandas().sort_values("key")
    keys, new = table["key"].to_numpy(np.int64), table["id"].to_numpy(np.int32)
    more = not pairs.where(F.col("id") > held).isEmpty()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, ids = _lists(batch.column("ids"))
            found = pairs_in(ids)
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            known = keys[at] == found
            ids = np.where(known, new[at], 0).astype(np.int32)
            if more:
                open_at = np.flatnonzero(~known & (found > 0))
                yield _open_sequences(offsets, ids, found[open_at], open_at, pa.int64())
            else:
                yield _sequences(offsets, ids)

    if not more:
        return sequences.mapInArrow(encoded, "ids array<int>")
    parts = sequences.mapInArrow(encoded, "ids array<int>, places array<int>, keys array<long>")
    return with_all_ids(parts, pairs.where(F.col("id") > held))


# --- phrases ------------------------------------------------------------------------------


def ranked(counts: DataFrame, least: int) -> DataFrame:
    """(key, n, id) of the keys found ``least`` times or more; the most frequent has id 1."""
    frequent = counts.where(F.col("n") >= least)
    return stored(global_rank(frequent, [F.desc("n"), F.asc("key")], out="id"), "frequent")


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, held: int = HELD) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words per language, and a table of frequent phrases per length.

    ``docs`` has ``lang`` and a binary ``text``.  The first table has (key, n, id) of words,
    the others of pairs: the ids of a phrase without its last and without its first word.
    """
    counts = docs.mapInPandas(_word_counts, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    totals = counts.groupBy(F.expr("left(key, length(key) - length(substring_index(key, '\t', -1)) - 1)").alias("lang"))
    totals, levels = totals.agg(F.sum("n").alias("total")), [ranked(counts, least)]
    sequences = None
    while len(levels) < longest and not levels[-1].isEmpty():
        if sequences is None:
            sequences = word_sequences(docs, levels[0], held)
        else:
            sequences = pair_sequences(sequences, levels[-1], held)
        sequences = stored(sequences, "sequences")
        pairs = sequences.mapInArrow(_pair_counts, "key long, n long")
        levels.append(ranked(pairs.groupBy("key").agg(F.sum("n").alias("n")), least))
    return totals, levels


def described(levels: list[DataFrame]) -> DataFrame:
    """All phrases with two or more words that no longer one explains.

    Columns: lang, words, n, and the counts of all beginnings (``heads``) and ends (``tails``).
    """
    tab = F.expr("substring_index(key, '\t', -1)")
    none = F.array().cast("array<long>")
    parts = levels[0].select(
        "id", "n", F.expr("left(key, length(key) - length(substring_index(key, '\t', -1)) - 1)").alias("lang"),
        F.array(tab).alias("words"), none.alias("heads"), none.alias("tails"),
    )
    found = None
    for k, level in enumerate(levels[1:], 2):
        head, tail = F.shiftright("key", 32).alias("head"), F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)).alias("tail")
        left = parts.select(F.col("id").alias("head"), F.col("n").alias("n_head"), "lang", "words", "heads")
        right = parts.select(F.col("id").alias("tail"), F.col("n").alias("n_tail"), F.element_at("words", -1).alias("last"), "tails")
        parts = stored(level.select("id", "n", head, tail).join(left, "head").join(right, "tail").select(
            "id", "n", "lang", F.array_append("words", F.col("last")).alias("words"),
            F.array_append("heads", F.col("n_head")).alias("heads"),
            F.concat(F.array("n_tail"), "tails").alias("tails"),
        ), "phrases")
        kept = parts
        if k < len(levels):
            longer = levels[k].select(F.explode(F.array(head, tail)).alias("id"), "n").distinct()
            kept = parts.join(longer, ["id", "n"], "left_anti")
        kept = kept.select("lang", "words", "n", "heads", "tails")
        found = kept if found is None else found.union(kept)
    return found


def first_per_key(df: DataFrame, key: str, order: list, count: int) -> DataFrame:
    """The first ``count`` rows of every key with their ``rank``; large keys are sorted in shares."""
    within = Window.partitionBy(key, "_share").orderBy(*order)
    some = df.withColumn("_share", F.pmod(F.xxhash64(*df.columns), F.lit(_SALTS)))
    some = some.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= count).drop("_share")
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return some.withColumn("rank", rank).where(F.col("rank") <= count)


def collocations(
    docs: DataFrame,
    least: int = LEAST,
    longest: int = LONGEST,
    first: int = 2000,
    held: int = HELD,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Per language the ``first`` phrases of 2 to ``longest`` words: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs ``a`` times, ``least`` or more.  It is cut in two where its parts,
    found ``l`` and ``r`` times among ``n`` words, explain it best: ``score`` is the least of
    1000 a n / (l r), rounded down.  A phrase that only occurs inside one longer phrase is
    left out.  Null texts are empty; a null language is ``und``; repeated rows count again.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    totals, levels = frequent_phrases(texts, least, longest, held)
    if len(levels) < 2:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    wide = lambda name: f"cast({name} as decimal(19, 0))"
    cut = F.expr(
        f"array_min(transform(heads, (l, k) -> struct((1000 * {wide('n')} * {wide('total')}) div ({wide('l')} * {wide('tails[k]')})"
        " as score, k as k, l as l, tails[k] as r)))"
    )
    scored = described(levels).join(totals, "lang").select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), cut.alias("cut"), F.col("total").alias("n")
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = first_per_key(scored, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], first)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
