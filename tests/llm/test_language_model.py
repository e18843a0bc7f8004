"""The byte model against a plain full context tree, and the baseline against plain counts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabletrends.llm import language_model
from tabletrends.llm.language_model import DEPTH, language_scores

COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def lowered(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "").encode()


def bits_of(text):
    """(bits decided so far, bit, the bytes before the current one from the nearest on)."""
    raw = bytes(DEPTH) + b" ".join([*lowered(text).split(), b"\0"])
    for k in range(DEPTH, len(raw)):
        bits = f"{raw[k]:08b}"
        for b in range(8):
            yield bits[:b], int(bits[b]), raw[k - DEPTH : k][::-1]


def tree_scores(texts, training):
    """Log10 probability of each text, from a context tree with every node."""
    counts = {}
    for text, learnt in zip(texts, training, strict=True):
        for node, bit, before in bits_of(text) if learnt else ():
            for depth in range(DEPTH + 1):
                counts.setdefault((node, before[:depth]), [0, 0])[bit] += 1
    children = {}
    for node, context in counts:
        if context:
            children.setdefault((node, context[:-1]), []).append((node, context))
    kt = lambda z, o: math.lgamma(z + 0.5) + math.lgamma(o + 0.5) - math.lgamma(z + o + 1) - math.log(math.pi)
    weighted, stop = {}, {}
    for key in sorted(counts, key=lambda key: -len(key[1])):
        own = kt(*counts[key])
        if len(key[1]) == DEPTH:
            weighted[key], stop[key] = own, 1.0
        else:
            both = np.logaddexp(own, sum(weighted[c] for c in children[key]))
            weighted[key], stop[key] = both - math.log(2), math.exp(own - both)

    def chance(node, before, depth=0, last=0.5):
        zeros, ones = counts.get((node, before[:depth]), (0, 0))
        if not zeros + ones:
            return last  # no longer context was seen either
        own, share = (ones + 0.5) / (zeros + ones + 1), stop[node, before[:depth]]
        return own if depth == DEPTH else share * own + (1 - share) * chance(node, before, depth + 1, own)

    score = lambda bit, p: math.log10(p if bit else 1 - p)
    return [sum(score(bit, chance(node, before)) for node, bit, before in bits_of(text)) for text in texts]


def word_scores(texts, training):
    """(n_tokens, n_known, train_tokens, base score) of each text from plain counts."""
    tokens = [[*lowered(text).split(), None] for text in texts]
    c = Counter(t for some, learnt in zip(tokens, training, strict=True) if learnt for t in some)
    total, kinds = sum(c.values()), len(c)
    return [
        (len(some), sum(c[t] > 0 for t in some), total,
         sum(math.log10((c[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in some))
        for some in tokens
    ]


@pytest.fixture(scope="module")
def texts():
    """Made-up words, with null, empty, blank, repeated and long texts."""
    rng = np.random.default_rng(2)
    words = ["the", "then", "there", "Ünder", "under", "a", "ab", "abba", "x1", "日本", "over", "OVER"]
    text = lambda n: " ".join(words[k] for k in np.minimum(rng.exponential(4, n), 11).astype(int))
    return [*[text(30) for _ in range(25)], None, "", " \n", text(1500), "qqq zzz", "same words", "same words"]


@pytest.mark.parametrize("common", [1_000_000, 20])
def test_scores_match_plain_versions(spark, texts, common, monkeypatch):
    monkeypatch.setattr(language_model, "_CHUNK", 300)
    rows = [(k, text, k % 5 != 1, "key", 1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean, key string, n int").repartition(3)
    found = language_scores(docs, F.col("training"), common_words=common, common_bytes=common)
    found = {r[0]: r[1:] for r in found.select(COLUMNS).collect()}
    learnt = [row[2] for row in rows]
    plain = zip(word_scores(texts, learnt), tree_scores(texts, learnt), strict=True)
    for k, ((n, known, total, base), score) in enumerate(plain):
        assert found[k][:3] == (n, known, total)
        assert found[k][3:] == pytest.approx((base, score), abs=1e-3, rel=1e-6)


def test_rows_without_ids_or_training(spark):
    rows = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, "one")], "doc_id long, text string")
    found = language_scores(rows, F.lit(None).cast("boolean")).collect()
    assert len(found) == 3 and {r["train_tokens"] for r in found} == {0}
    assert next(r["score"] for r in found if r["doc_id"] == 3) == pytest.approx(8 * len("one \0") * math.log10(0.5))
    assert len({r["score"] for r in found if r["doc_id"] is None}) == 1
