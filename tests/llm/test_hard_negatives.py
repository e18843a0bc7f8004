"""Hard negatives against a plain search of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabletrends.llm import hard_negatives as module
from tabletrends.llm.hard_negatives import Bucket, hard_negatives, scores_in
from tabletrends.llm.queries import embedding_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, length int"


def plain(rows, every=7):
    """(anchor, positive, rank, negative, both scores) by scoring everything."""
    good = {
        i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for anchor, (label, v) in good.items():
        if anchor % every:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(v, w, strict=False)), i, other == label)  # the shorter vector ends in zeros
            for i, (other, w) in good.items() if i != anchor
        )
        for ps, p, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and 50 * -ps <= 100 * -s[0] <= 95 * -ps][:3]
            found += [(anchor, p, rank, n, -ps, -ns) for rank, (ns, n, _) in enumerate(fits, 1)]
    return sorted(found)


def floats(values):
    return [float(np.float32(x)) for x in values]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 8))
    made = []
    for k in range(400):
        v = centres[k % 4] + rng.normal(size=8) * rng.choice([0.05, 1.0])
        made.append((k, floats(v / np.linalg.norm(v) * rng.choice([0.3, 1.0, 2.0])), int(rng.integers(3))))
    same = made[14][1]
    made += [(k, same, k % 3) for k in range(400, 480)]  # one common vector
    odd = [None, [], [0.0] * 8, [0.5, 0.5], [float("nan")] * 8, [math.inf] * 8, [None, *[0.1] * 7]]
    return [*made, *[(500 + k, v, 1) for k, v in enumerate(odd)], (550, same, None), (553, same, 9)]


@pytest.mark.parametrize("block", [16_384, 20])
def test_matches_a_plain_search(spark, rows, block, monkeypatch):
    monkeypatch.setattr(module, "FIRST_BUCKET", 16)
    monkeypatch.setattr(module, "BUCKET", 64)
    docs = spark.createDataFrame([(*row, "id", "vector", 1) for row in rows], SCHEMA).repartition(3)
    found = hard_negatives(docs, F.col("vec_id") % 7 == 0, block=block).collect()
    assert sorted(map(tuple, found)) == plain(rows)
    assert hard_negatives(docs.limit(0), F.lit(True)).count() == 0


def test_ranges_rule_out_rows_but_no_result():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-200, 200, (5000, 6)).astype(np.int32)
    anchors, lengths = vectors[:40], np.sqrt((vectors[:40].astype(float) ** 2).sum(axis=1))
    bucket = Bucket(vectors)
    least = (0.97 * lengths * bucket.longest).astype(np.int64)
    k, row, score = scores_in(bucket, anchors, least)
    every = anchors.astype(np.int64) @ vectors.T.astype(np.int64)
    assert sorted(zip(k, row, score, strict=True)) == [(a, b, every[a, b]) for a, b in np.argwhere(every >= least[:, None])]
    reachable, focus, low, high = bucket.ranges(anchors, least)
    kept = [bucket.candidates(*one) for one in zip(focus[reachable], low[reachable], high[reachable], strict=True)]
    assert np.mean([rows is not None and len(rows) < 250 for rows in kept]) > 0.5


def test_large_numbers_are_exact():
    rows = np.array([[1 << 26, 1], [1 << 26, -1], [-(1 << 26), 3]], np.int32)
    _, _, scores = scores_in(Bucket(rows), rows[:1], np.array([-(1 << 62)]))
    assert sorted(scores.tolist()) == [3 - (1 << 52), (1 << 52) - 1, (1 << 52) + 1]


def test_query_on_odd_tables(spark, odd):
    rows = [
        (r["vec_id"], r["embedding"], None if r["label"] is None else (r["label"] + (r["vec_id"] % 7 == 0)) % 10)
        for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    ]
    assert sorted(map(tuple, embedding_negatives(spark, odd).collect())) == plain(rows, every=50)
