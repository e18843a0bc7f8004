"""Benchmark decontamination: shared passages found by winnowing.

A text's fingerprints are the smallest hash of 5 words among every 6 neighbouring
ones.  Two texts that share 10 consecutive words share all hashes inside them, and
so a fingerprint.  Joining the fingerprints of documents and benchmark items leaves
the few documents that may hold a benchmark passage; there the hits are extended to
the full windows and every covered word is marked.

A passage that many items quote is found once at each of its places.  The items are
added once per document, and windows quoted by the same items count as one for that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabletrends.llm.native_words import runs, words_of
from tabletrends.llm.stored import stored, with_ids

#: Words in a hash; neighbours it is compared with; the shared length that is always found.
HASH_WORDS, NEIGHBOURS = 5, 6
WINDOW = HASH_WORDS + NEIGHBOURS - 1


def fingerprints(hashes: Column) -> Column:
    """The smallest of each ``NEIGHBOURS`` hashes in a row."""
    return F.transform(
        hashes, lambda one, at: F.least(one, *(F.get(hashes, at + k) for k in range(1, NEIGHBOURS)))
    )


def _marks(texts: DataFrame, short: list[int]) -> DataFrame:
    """(id, mark): what a text must share with another one to share a window.

    Items shorter than a window are found by all runs of their length.
    """
    hashed = texts.select("id", "words", runs(F.col("words"), HASH_WORDS).alias("hashes"))
    marks = F.concat(fingerprints(F.col("hashes")), *(runs(F.col("words"), n) for n in short))
    return hashed.select("id", F.explode(F.array_distinct(marks)).alias("mark"))


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """(id, start, window, length) for every run of ``length`` words."""
    return (
        texts.where(F.size("words") >= length)
        .select("id", F.size("words").alias("n"), F.posexplode(runs(F.col("words"), length)).alias("start", "window"))
        .where(F.col("start") + length <= F.col("n"))
        .select("id", F.col("start").cast("long"), "window", F.lit(length).alias("length"))
    )


def benchmark_hits(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Per document with a benchmark passage: its id, n_hit (covered words) and items (their ids).

    A passage is ``WINDOW`` consecutive words of an item, or the whole item if it is
    shorter.  Words are lower-cased (A-Z) and split at everything else in ASCII.
    Null and empty texts have no words and no hits; repeated items count once.
    """
    words = words_of(F.col(text_col)).alias("words")
    tests = stored(items.select(F.col(item_col).alias("id"), words).where(F.size("words") > 0), "benchmark")
    length = F.least(F.size("words"), F.lit(WINDOW))
    lengths = sorted(row[0] for row in tests.select(length).distinct().collect())
    short = [n for n in lengths if n < WINDOW]
    texts = docs.select(F.col(id_col).alias("id"), words)
    wanted = _marks(tests, short).select("mark").distinct()
    suspects = stored(_marks(texts, short).join(wanted, "mark", "left_semi").select("id").distinct(), "suspects")

    near = with_ids(docs.select(F.col(id_col).alias("id"), text_col), suspects, "id").select("id", words)
    if not lengths:  # an empty benchmark
        return docs.select(
            F.col(id_col), F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")
        ).limit(0)
    passages = reduce(DataFrame.union, [_windows(tests.where(length == n), n) for n in lengths])
    passages = stored(passages.select("window", F.col("id").alias("item")).distinct(), "passages")
    quoted_by = [F.bit_xor(F.xxhash64("item", F.lit(k))).alias(f"items_{k}") for k in range(2)]
    windows = passages.groupBy("window").agg(F.count("*").alias("n_items"), *quoted_by)
    same = ["n_items", "items_0", "items_1"]
    windows = windows.join(windows.groupBy(same).agg(F.min("window").alias("first")), same).select("window", "first")
    places = reduce(DataFrame.union, [_windows(near, n) for n in lengths])
    hits = stored(places.join(windows, "window").select("id", "start", "length", "first"), "hits")

    spans = hits.groupBy("id", "start").agg((F.col("start") + F.max("length")).alias("end"))
    earlier = Window.partitionBy("id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    covered = spans.select("id", F.greatest(new, F.lit(0)).alias("new")).groupBy("id").agg(F.sum("new").alias("n_hit"))
    of_items = (
        hits.select("id", F.col("first").alias("window"))
        .distinct()
        .join(passages, "window")
        .select("id", F.col("item").cast("string").alias("item"))
        .distinct()
        .groupBy("id")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
    )
    return covered.join(of_items, "id").withColumnRenamed("id", id_col)


def without_benchmark(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    key = options.get("id_col", "doc_id")
    return with_ids(docs, stored(benchmark_hits(docs, items, **options).select(key), "contaminated"), key, "left_anti")
