"""Hard negatives for anchor vectors: rows of another label that score close to a positive.

All rows are scored against blocks of anchors.  Rows lie in the order of their length,
so a task reads them as buckets of similar length.  A bucket is skipped for an anchor
whose best rows so far it cannot reach.  Otherwise the score still needed limits the
angle between the two, and with it the values that a row may have in the anchor's
largest coordinates.  Lists of the bucket's values, sorted by coordinate, give the rows
within these ranges; only rows in all of them are scored.  Ranges that hold most of a
bucket rule out too little to be worth it, so then the whole bucket is scored at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletrends.llm.stored import stored
from tabletrends.sources.folders import run_folder

#: Anchors whose vectors travel to every task at once (a few MB).
ANCHORS = 16_384
#: Rows of a bucket.  The first is small: it only finds scores to start with.
FIRST_BUCKET, BUCKET = 512, 8192
#: Coordinates of an anchor whose ranges are looked up.
FOCUS = 4
#: Ranges that hold more than this share of a bucket are not used.
WIDE = 0.25
#: Whole-number components are held to this size, so that every score fits a long.
LARGEST = 1 << 26
_ANCHORS_AT_ONCE = 1024


@dataclass
class Searches:
    """What to find: for anchor k the best ``count`` rows in each of its ranges of scores."""

    ids: np.ndarray  # (anchors,)
    labels: np.ndarray
    vectors: np.ndarray  # (anchors, dimensions)
    lows: np.ndarray  # (anchors, ranges); a range without scores has low > high
    highs: np.ndarray
    count: int
    same_label: bool


class Bucket:
    """Rows of similar length, with a sorted list of (value, row) per coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.longest = float(lengths.max())
        self.units = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = self.units.argsort(axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0)

    def ranges(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each anchor: whether any row can reach ``least``, its focus, and the feasible values there."""
        lengths = np.sqrt((anchors.astype(float) ** 2).sum(axis=1))
        needed = least / np.maximum(lengths * self.longest, 1e-300) - 1e-9
        focus = np.argpartition(-abs(anchors), min(FOCUS, anchors.shape[1]) - 1, axis=1)[:, :FOCUS]
        values = np.take_along_axis(anchors, focus, axis=1) / np.maximum(lengths, 1e-300)[:, None]
        # A row within this angle of the anchor is within it of the anchor's angle to each axis.
        # Scores of 0 and less say nothing of the angle, since short rows reach them too.
        angle = np.where(needed > 0, np.arccos(np.clip(needed, -1, 1)), np.pi)[:, None]
        to_axis = np.arccos(np.clip(values, -1, 1))
        low, high = np.cos(np.minimum(to_axis + angle, np.pi)), np.cos(np.maximum(to_axis - angle, 0))
        return needed <= 1, focus, low - 1e-9, high + 1e-9

    def candidates(self, focus: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray | None:
        """The rows within all ranges of one anchor, or None if these rule out too little."""
        bounds = [
            (np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, "right"))
            for f, a, b in zip(focus, low, high, strict=True)
        ]
        tightest = min(range(len(bounds)), key=lambda k: bounds[k][1] - bounds[k][0])
        start, end = bounds[tightest]
        if end - start > WIDE * len(self.vectors):
            return None
        rows = self.order[start:end, focus[tightest]]
        values = self.units[rows[:, None], focus]
        return rows[((values >= low) & (values <= high)).all(axis=1)]


def _exact(*tables: np.ndarray) -> type:
    """The fastest number type that holds all inner products of the whole numbers exactly."""
    most = np.prod([max(float(abs(t).max(initial=0)), 1.0) for t in tables]) * tables[0].shape[1]
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def scores_in(bucket: Bucket, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of all scores of ``least`` or more."""
    reachable, focus, low, high = bucket.ranges(anchors, least)
    pruned: dict[int, np.ndarray] = {}
    smallest, largest = bucket.sorted[0], bucket.sorted[-1]
    # A range can only rule out rows where it ends inside the bucket's values.
    narrow = reachable & ((low > smallest[focus]) | (high < largest[focus])).any(axis=1)
    for k in np.flatnonzero(narrow):
        rows = bucket.candidates(focus[k], low[k], high[k])
        if rows is not None:
            pruned[k] = rows
    kind = _exact(bucket.vectors, anchors)
    vectors, found = bucket.vectors.astype(kind), []
    whole = np.array([k for k in np.flatnonzero(reachable) if k not in pruned], int)
    if len(whole):
        scores = anchors[whole].astype(kind) @ vectors.T
        k, row = np.nonzero(scores >= least[whole, None])
        found.append((whole[k], row, scores[k, row].astype(np.int64)))
    for k, rows in pruned.items():
        scores = (vectors[rows] @ anchors[k].astype(kind)).astype(np.int64)
        enough = scores >= least[k]
        found.append((np.full(enough.sum(), k), rows[enough], scores[enough]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def best_rows(buckets: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], wanted: Searches) -> np.ndarray:
    """The best rows per anchor and range: columns (anchor * ranges + range, score, id).

    ``buckets`` gives ids, labels and vectors.  Higher scores come first, then smaller ids.
    """
    n, ranges = wanted.lows.shape
    least, best = wanted.lows.ravel().copy(), np.zeros((0, 3), np.int64)
    for ids, labels, vectors in buckets:
        bucket, news = Bucket(vectors), [best]
        for at in range(0, n, _ANCHORS_AT_ONCE):
            some = slice(at, at + _ANCHORS_AT_ONCE)
            open_ranges = np.where(wanted.lows <= wanted.highs, least.reshape(n, ranges), np.iinfo(np.int64).max)
            k, row, score = scores_in(bucket, wanted.vectors[some], open_ranges[some].min(axis=1))
            k = k + at
            fits = (labels[row] == wanted.labels[k]) == wanted.same_label
            fits &= ids[row] != wanted.ids[k]
            k, row, score = k[fits], row[fits], score[fits]
            for r in range(ranges):
                place = k * ranges + r
                fits = (score >= least[place]) & (score <= wanted.highs[k, r])
                news.append(np.stack([place[fits], score[fits], ids[row[fits]]], axis=1))
        best = np.concatenate(news)
        best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
        first = np.r_[True, best[1:, 0] != best[:-1, 0]][: len(best)]
        rank = np.arange(len(best)) - np.flatnonzero(first)[np.cumsum(first) - 1]
        best, rank = best[rank < wanted.count], rank[rank < wanted.count]
        last = best[rank == wanted.count - 1]
        least[last[:, 0]] = last[:, 1]
    return best


# --- Spark jobs ---------------------------------------------------------------------------


def whole_numbers(vector: Column, scale: int, size: int) -> Column:
    """Every component times ``scale``, rounded down; zeros fill up to ``size`` components."""
    held = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST))
    return F.concat(F.transform(vector, lambda x: held(x).cast("int")), F.array_repeat(F.lit(0), F.lit(size) - F.size(vector)))


def usable(vector: Column) -> Column:
    """Whether a vector is there and has finite components only."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def by_length(rows: DataFrame) -> DataFrame:
    """(id, label, vector) stored from the longest vector to the shortest."""
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = rows.withColumn("length", length).repartitionByRange(F.desc("length"), "id")
    return stored(rows.sortWithinPartitions(F.desc("length"), "id").drop("length"), "by-length")


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    size = FIRST_BUCKET
    for batch in batches:
        ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
        if not len(ids):
            continue
        vectors = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)
        at = 0
        while at < len(ids):
            yield tuple(x[at : at + size] for x in (ids, labels, vectors))
            at, size = at + size, BUCKET


def searched(rows: DataFrame, wanted: Searches) -> DataFrame:
    """(anchor_id, range, id, score, rank) of the best rows per anchor and range of scores."""
    ranges = wanted.lows.shape[1]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, score, ids = best_rows(_buckets(batches), wanted).T
        columns = [wanted.ids[place // ranges], place % ranges, ids, score]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "range", "id", "score"])

    parts = rows.mapInArrow(found, "anchor_id long, range long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id"))
    return parts.withColumn("rank", rank).where(F.col("rank") <= wanted.count)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    block: int = ANCHORS,
) -> DataFrame:
    """Per anchor, positive and rank: anchor_id, positive_id, rank, negative_id and both scores.

    A score is the inner product of the vectors as whole numbers (times ``scale``, rounded
    down).  The positives of an anchor are the best other rows of its label.  Its negatives
    for one of them are the best rows of other labels that score between ``percent`` of it.
    Ties go to the smaller id.  Rows without an id, label or vector, or with a component that
    is null or not finite, take no part; shorter vectors end in zeros.  A row never serves
    an anchor with its own id; further copies of an id count as rows of their own.  Each block
    of anchors is one pass over all rows for the positives and one for the negatives.
    """
    vector, spark = F.col(vector_col), rows.sparkSession
    rows = rows.where(usable(vector) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    size = rows.agg(F.max(F.size(vector))).first()[0] or 1
    chosen = F.coalesce(anchors, F.lit(False)).alias("is_anchor")
    table = by_length(rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        whole_numbers(vector, scale, size).alias("vector"), chosen,
    ))
    asking, rows = table.where("is_anchor").drop("is_anchor"), table.drop("is_anchor")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    path, last = run_folder(spark, "hard-negatives"), None
    spark.createDataFrame([], schema).write.parquet(path)
    while True:
        # The next anchors by id; of a repeated id the row with the smallest label and vector asks.
        later = asking if last is None else asking.where(F.col("id") > last)
        some = later.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).orderBy("id").limit(block)
        some = some.select("id", "r.*").toPandas()
        if some.empty:
            return spark.read.schema(schema).parquet(path)
        last = int(some["id"].iloc[-1])
        ids, labels, vectors = some["id"].to_numpy(), some["label"].to_numpy(), np.stack(some["vector"]).astype(np.int32)
        bound = np.full((len(ids), 1), np.iinfo(np.int64).max)
        near = searched(rows, Searches(ids, labels, vectors, -bound, bound, positives, True)).toPandas()

        lows, highs = np.full((len(ids), positives), 1), np.zeros((len(ids), positives), np.int64)
        positive = np.zeros((2, len(ids), positives), np.int64)
        at = np.searchsorted(ids, near["anchor_id"]), near["rank"].to_numpy() - 1
        score = near["score"].to_numpy()
        positive[0][at], positive[1][at] = near["id"], score
        lows[at], highs[at] = -(-percent[0] * score // 100), percent[1] * score // 100
        far = searched(rows, Searches(ids, labels, vectors, lows, highs, negatives, False))
        known = spark.createDataFrame(near.rename(columns={"id": "positive_id", "score": "positive_score"}).assign(
            range=near["rank"].astype(np.int64) - 1)[["anchor_id", "range", "positive_id", "positive_score"]],
            "anchor_id long, range long, positive_id long, positive_score long",
        )
        far.join(known, ["anchor_id", "range"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
