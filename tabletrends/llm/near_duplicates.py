"""Near-duplicate texts: MinHash signatures joined by Hamming distance.

Each text is the set of its word shingles.  A signature keeps a few bits of 40
minimum hashes, in 8 chunks of 5 values.  If two signatures differ in fewer than
16 values, some chunk differs in at most one (pigeonhole), so looking up every
chunk with each one of its values left out finds all such pairs: 40 keys per text.

Most chance finds share a passage or are copies with too many edits.  They are
ruled out by the Hamming distance of the signatures and by parity bits: a set
flips one of 1024 bits for each member, so the bits in which two sets differ never
outnumber the members that only one of them has.  The rest is confirmed on the
full sets.

Large groups of alike texts never become all their pairs.  Equal sets are one
text.  Then every text is compared with the smallest id under each of its keys
only, and the confirmed links form components; pairs are looked up one by one
only between texts that are still in different components.

Texts that share a page template, but are not near-duplicates, can crowd one key.
There a pair is looked up only if it also shares a rare shingle.  Rank the members
of every set from rare to common in one order: two sets that are alike enough then
meet in the first few members of the smaller one and some more of the larger one,
so no link is lost, and the template's own shingles come last.  How many more
depends on both sizes, so sets meet by shingle and size band: texts of one length
that strayed too far from a large group of copies then seldom meet its members.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrends.llm.graph import components
from tabletrends.llm.stored import stored, with_ids
from tabletrends.llm.words import SPACES, Tokenizer, mixed, windows

#: A signature has CHUNKS integers of VALUES minimum hashes cut to BITS bits.
CHUNKS, VALUES, BITS = 8, 5, 12
#: Differing signature bits up to which a pair is confirmed.  A pair of similarity 0.8
#: has 48 on average with a standard deviation of 16, unrelated texts have 240.
MAX_DISTANCE = 115
PARITY_BITS = 1024
#: Unconnected partners per text above which the texts under a key count as crowded.
CROWD = 16
#: Shingles are ranked by the number of texts in their hash bucket, a table of fixed size.
RANK_BITS = 18
#: Leading bits of a set's size that name its size band.
BAND_BITS = 3

_seeds = np.random.default_rng(11).integers(1, 1 << 63, (2, CHUNKS * VALUES), dtype=np.uint64)
_shifts = np.arange(VALUES, dtype=np.uint64) * np.uint64(BITS)
_lanes = [((1 << BITS) - 1) << (BITS * k) for k in range(VALUES)]


def shingles(text: bytes | None, size: int, tokenizer: Tokenizer) -> np.ndarray:
    """The distinct shingle hashes of a text in ascending order."""
    return np.unique(windows(tokenizer.hashes(text), size))


def signature(members: np.ndarray) -> list[int]:
    """``CHUNKS`` integers, each packing ``VALUES`` minimum hashes cut to ``BITS`` bits."""
    flips, factors = _seeds[0][:, None], _seeds[1][:, None] | np.uint64(1)
    least = np.min(
        [((members[at : at + 4096] ^ flips) * factors).min(axis=1) for at in range(0, len(members), 4096)],
        axis=0,
    )
    values = mixed(least) >> np.uint64(64 - BITS)
    return (values.reshape(CHUNKS, VALUES) << _shifts).sum(axis=1).astype(np.int64).tolist()


def parity(members: np.ndarray) -> list[int]:
    """``PARITY_BITS`` bits as integers: whether an odd number of members fall on each."""
    odd = np.bincount((members % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def sketch(text: Column, size: int) -> Column:
    """Struct of the set's size, two hashes that identify it, signature and parity bits."""

    @F.pandas_udf("n_shingles long, set_a long, set_b long, signature array<long>, parity array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        tokenizer, rows = Tokenizer(SPACES, lower=True), []
        for text in texts:
            members = shingles(text, size, tokenizer)
            if len(members):
                marks = [int(x.sum().astype(np.int64)) for x in (members, mixed(members))]
                rows.append((len(members), *marks, signature(members), parity(members)))
            else:
                rows.append((0, 0, 0, None, None))
        names = ["n_shingles", "set_a", "set_b", "signature", "parity"]
        return pd.DataFrame(rows, columns=names)

    return sketched(text.cast("binary"))


def shingle_set(text: Column, size: int) -> Column:
    """The distinct shingle hashes of a text as an array."""

    @F.pandas_udf("array<long>")
    def members(texts: pd.Series) -> pd.Series:
        tokenizer = Tokenizer(SPACES, lower=True)
        return pd.Series([shingles(t, size, tokenizer).view(np.int64) for t in texts])

    return members(text.cast("binary"))


def lookup_keys(signature: Column) -> Column:
    """One key for each chunk and each value left out of it."""
    return F.array(*[
        F.xxhash64(F.lit(c * VALUES + k), signature[c].bitwiseAND(F.lit(~lane)))
        for c in range(CHUNKS)
        for k, lane in enumerate(_lanes)
    ])


def differing_bits(x: Column, y: Column, length: int) -> Column:
    """Hamming distance of two arrays of ``length`` integers."""
    return reduce(add, [F.bit_count(x[k].bitwiseXOR(y[k])) for k in range(length)])


def promising(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may share ``percent`` of their union, judged by their sketches."""
    x, y = F.col("x.parity"), F.col("y.parity")
    both = F.col("x.n_shingles") + F.col("y.n_shingles")
    only_one = differing_bits(x, y, PARITY_BITS // 64)
    far = differing_bits(F.col("x.signature"), F.col("y.signature"), CHUNKS)
    return (
        pairs.join(sketches.alias("y"), F.col("b") == F.col("y.first"))
        .join(sketches.alias("x"), F.col("a") == F.col("x.first"))
        .where(((100 + percent) * only_one <= (100 - percent) * both) & (far <= MAX_DISTANCE))
        .select("a", "b")
    )


def size_band(n: int) -> int:
    """The smallest size in the band of ``n``: all but its leading bits are zero."""
    rest = max(n.bit_length() - BAND_BITS, 0)
    return n >> rest << rest


def texts_by_bucket(texts: DataFrame, size: int) -> DataFrame:
    """(bucket, count) of the shingles of all ``texts``, added up within each task first."""

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, counts = Tokenizer(SPACES, lower=True), np.zeros(1 << RANK_BITS, np.int64)
        for part in parts:
            for text in part["text"]:
                np.add.at(counts, shingles(text, size, tokenizer) >> np.uint64(64 - RANK_BITS), 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "count": counts[used]})

    found = texts.select(F.col("text").cast("binary")).mapInPandas(counted, "bucket long, count long")
    return found.groupBy("bucket").agg(F.sum("count").alias("count"))


def rare_shingles(text: Column, size: int, percent: int, texts_in_bucket: np.ndarray) -> Column:
    """The rarest members of a set: ``few`` to find it by, ``more`` to find smaller sets with.

    Of two sets that share ``percent`` of their union, the smaller one has one of its
    few among the more of the larger one.  Each is a mark, a member plus the size band of
    the smaller set, and the largest set that may be met by it: ``n`` is the set's own
    size, and the sets must share ``percent / (100 + percent)`` of both sizes from that
    member on.  Members that no other text has are left out.
    """

    @F.pandas_udf("n int, few array<struct<mark:long,reach:int>>, more array<struct<mark:long,reach:int>>")
    def rarest(texts: pd.Series) -> pd.DataFrame:
        tokenizer, rows = Tokenizer(SPACES, lower=True), []
        for text in texts:
            members = shingles(text, size, tokenizer)
            n = len(members)
            counts = texts_in_bucket[members >> np.uint64(64 - RANK_BITS)]
            order = np.argsort(counts, kind="stable")
            reach = (n - np.arange(n)) * (100 + percent) // percent - n
            shared = counts[order] > 1
            ranked, reach = members[order].view(np.int64)[shared], reach[shared]

            def marks(band: int, partner: int) -> list[dict]:
                """What meets the sets of at least ``partner`` members."""
                met = reach >= partner
                return [{"mark": m, "reach": r} for m, r in zip((ranked[met] + band).tolist(), reach[met].tolist())]

            least, bands = -(-percent * n // 100), [size_band(n)]
            while bands[-1] > least:
                bands.append(size_band(bands[-1] - 1))
            rows.append((n, marks(bands[0], n), [m for b in bands for m in marks(b, max(b, least))]))
        return pd.DataFrame(rows, columns=["n", "few", "more"])

    return rarest(text.cast("binary"))


def across(x: DataFrame, y: DataFrame, kind: Sequence[str] = (), fits: str = "true") -> DataFrame:
    """Pairs (a, b) of ids (``first``) that share a mark but no component.

    Components meet first and their members after that, so the texts of one large
    component are never paired with each other.  Members of a component that differ in
    the columns ``kind`` meet others separately, and only where ``fits`` holds for the
    kinds ``ours`` and ``theirs``: what does not fit is never paired text by text.
    """
    group = F.struct("component", *kind)
    x, y = x.select("mark", group.alias("ours"), "first"), y.select("mark", group.alias("theirs"), "first")
    met = (
        x.select("mark", "ours").distinct()
        .join(y.select("mark", "theirs").distinct(), "mark")
        .where("ours.component <> theirs.component").where(fits)
    )
    pairs = met.join(x.withColumnRenamed("first", "one"), ["mark", "ours"]).join(
        y.withColumnRenamed("first", "other"), ["mark", "theirs"]
    )
    return pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))


def crowded_pairs(crowd: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) among the (first, component) of ``crowd`` that share a rare shingle."""
    crowd = stored(crowd, "crowd")
    wanted = with_ids(texts, crowd.select(F.col("first").alias("id")), "id")
    found = texts_by_bucket(wanted.select("text"), size).toPandas()
    counts = np.zeros(1 << RANK_BITS, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["count"].to_numpy(np.int64)
    rare = wanted.select(F.col("id").alias("first"), rare_shingles(F.col("text"), size, percent, counts).alias("r"))
    rare = stored(rare.join(crowd, "first").select("first", "component", "r.*"), "rare-shingles")
    few, more = (
        rare.select("first", "component", "n", F.inline(name)).distinct() for name in ("few", "more")
    )
    return across(few, more, ["n", "reach"], "ours.n <= theirs.reach and theirs.n <= ours.reach")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""
    pairs = stored(pairs, "candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(
        with_ids(texts, stored(ids, "candidate-ids"), "id").select(
            "id", shingle_set(F.col("text"), size).alias("members")
        ),
        "shingles",
    )
    both = (
        pairs.join(sets.toDF("b", "of_b"), "b")
        .join(sets.toDF("a", "of_a"), "a")
        .select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"),
                F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    )
    union = F.col("n_a") + F.col("n_b") - F.col("common")
    return both.where(100 * F.col("common") >= percent * union).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Per document: its id, n_shingles and component_id (the smallest linked id).

    Two texts are linked if their sets of ``size``-word shingles (A-Z lower-cased;
    a shorter text is one shingle) share ``percent`` of their union.  Null, empty
    and blank texts have no shingles and are linked with nothing.  Ids should be
    unique; rows that repeat an id are alike or compared as one document.  Rows
    without an id get no component.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(
        texts.select("id", sketch(F.col("text"), size).alias("s")).select("id", "s.*"), "sketches"
    )
    same = ["set_a", "set_b", "n_shingles"]
    distinct = stored(
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy(*same)
        .agg(F.min("id").alias("first"), *(F.any_value(c).alias(c) for c in ("signature", "parity"))),
        "distinct-sets",
    )
    keys = distinct.select(F.explode(lookup_keys(F.col("signature"))).alias("key"), "first")

    # Each text against the smallest id under each of its keys.
    centres = keys.groupBy("key").agg(F.min("first").alias("a"), F.max("first").alias("last"))
    stars = (
        keys.join(centres.where("a < last").drop("last"), "key")
        .where("first > a")
        .select("a", F.col("first").alias("b"))
        .distinct()
    )
    links = stored(confirmed(promising(stars, distinct, percent), texts, size, percent), "star-links")

    # All pairs that share a key and are not connected yet.
    known = components(links, "a", "b")
    placed = distinct.join(known.toDF("first", "component"), "first", "left").select(
        F.explode(lookup_keys(F.col("signature"))).alias("mark"),
        "first",
        F.coalesce("component", "first").alias("component"),
    )
    split = (
        placed.groupBy("mark")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("mark")
    )
    unsettled = stored(placed.join(split, "mark", "left_semi"), "open-keys")
    n, alike = F.sum("n").cast("double"), F.sum(F.col("n").cast("double") ** 2)
    sizes = unsettled.groupBy("mark", "component").agg(F.count("*").alias("n")).groupBy("mark")
    crowds = stored(sizes.agg((n * n - alike > 2 * CROWD * n).alias("crowded")), "crowds")
    calm = unsettled.join(crowds.where("not crowded"), "mark", "left_semi")
    rest = across(calm, calm)
    if not crowds.where("crowded").isEmpty():
        crowd = unsettled.join(crowds.where("crowded"), "mark", "left_semi").select("first", "component").distinct()
        rest = rest.union(crowded_pairs(crowd, texts, size, percent))
    rest = promising(rest.distinct(), distinct, percent)
    links = links.union(confirmed(rest, texts, size, percent))
    final = distinct.select("first", *same).join(
        components(links, "a", "b").toDF("first", "component"), "first", "left"
    )
    final = final.select(*same, F.coalesce("component", "first").alias("component"))
    return sketches.join(final, same, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: its smallest id.

    Rows that repeat both id and text, a missing id included, stay once.
    """
    groups = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    of_id = groups.groupBy(id_col).agg(F.max("component_id").alias("kept"), F.count("*").alias("rows"))
    found = stored(of_id.where((F.col(id_col) != F.col("kept")) | (F.col("rows") > 1)), "copies")
    kept = with_ids(docs, found.where(F.col(id_col) != F.col("kept")), id_col, "left_anti")
    repeated = found.where("rows > 1")
    if repeated.isEmpty():
        return kept
    twice = with_ids(kept, repeated, id_col).union(kept.where(F.col(id_col).isNull()))
    once = with_ids(kept, repeated, id_col, "left_anti").where(F.col(id_col).isNotNull())
    return once.union(twice.dropDuplicates([id_col, text_col]))
