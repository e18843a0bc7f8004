"""Approximate operators checked against exact answers computed by brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from tabletrends.operators.text import tokenize
from tabletrends.plans import population as population_plans
from tabletrends.plans import text as text_plans


@pytest.fixture(scope="module")
def tokens(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "corpus_lines.parquet"))
    return tokenize(lines).cache()


def test_approx_quantiles_rank_error(spark, sf001):
    values = population_plans.cast_population_values(spark, sf001)
    approx = {r.Year: (r.q25, r.q50, r.q75) for r in population_plans.approx_population_quantiles(spark, sf001).collect()}
    per_year = {}
    for r in values.where(F.col("Population").isNotNull()).collect():
        per_year.setdefault(r.Year, []).append(r.Population)
    assert set(approx) == set(per_year)
    for year, vals in per_year.items():
        vals.sort()
        n = len(vals)
        for q, got in zip((0.25, 0.5, 0.75), approx[year]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (year, got)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_word_count_sample_estimates_common_words(spark, sf001):
    sample = {r.word: r for r in text_plans.word_count_sample(spark, sf001, fraction=0.5, seed=11).collect()}
    exact = {r.word: r["count"] for r in text_plans.word_frequencies(spark, sf001).collect()}
    common = sorted(exact, key=exact.get, reverse=True)[:20]
    for word in common:
        row = sample[word]
        assert abs(row.estimated_count - exact[word]) <= 5 * row.std_error + 2
