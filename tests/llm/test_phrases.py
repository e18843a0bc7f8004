"""Collocations against a plain count of every phrase.  All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabletrends.llm import phrases
from tabletrends.llm.phrases import collocations, compact, tile_counts

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(docs, least, first, longest=5):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        covered = {
            p[i : i + k] for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if f[p] >= f[p[i : i + k]]
        }
        scored = []
        for p in frequent:
            cuts = [(1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in covered:
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:first], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = ["the", "of", "New", "york", "city", "é", "Ü", "a b", "\x00", "x|", "ſ", "𝛼", *"abcdefgh"]
    ends = [" ", " ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", "!", "\r\n"]
    text = lambda n: "".join(words[min(int(rng.exponential(5)), 19)] + ends[rng.integers(12)] for _ in range(n))
    rows = [(["en", "fr", None, "", "a\tb"][k % 5], text(60)) for k in range(200)]
    return [*rows, ("en", None), ("en", ""), (None, " \n,"), ("fr", text(5000)), *[("en", "one two three four five six")] * 9]


@pytest.mark.parametrize("held", [1_000_000, 7])
def test_matches_a_plain_count(spark, texts, held):
    rows = [(lang, text, "key", 1) for lang, text in texts]
    docs = spark.createDataFrame(rows, "lang string, text string, key string, n int").repartition(5)
    found = collocations(docs, least=4, first=60, held=held).select(COLUMNS).collect()
    assert sorted(map(tuple, found)) == plain(texts, 4, 60)


def test_nothing_frequent(spark):
    none = spark.createDataFrame([], "lang string, text string")
    once = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    for docs in (none, once):
        found = collocations(docs)
        assert found.columns == COLUMNS and found.count() == 0


def test_dense_and_sparse_tiles_agree(monkeypatch):
    rng = np.random.default_rng(0)
    left, right = (np.minimum(rng.zipf(1.3, 200_000), 30_000).astype(np.int64) for _ in range(2))
    pairs = (left << 32) | right
    monkeypatch.setattr(phrases, "EDGE", 64)
    keys, counts = tile_counts(pairs)
    assert dict(zip(keys.tolist(), counts.tolist(), strict=True)) == Counter(pairs.tolist())


def test_one_gap_after_every_run():
    offsets, ids = compact(np.array([0, 4, 7, 7, 10]), np.array([0, 5, 0, 0, 0, 0, 0, 6, 7, 0]))
    assert offsets.tolist() == [0, 2, 2, 2, 5] and ids.tolist() == [5, 0, 6, 7, 0]
