"""Keyed operators with one key holding a third of all rows.

Results must equal a brute-force answer, and the plans must aggregate on the
map side so the hot key reaches the shuffle as one row per partition.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabletrends.operators.aggregate import count_by
from tabletrends.operators.regression import fit_by_key
from tabletrends.operators.series import dedupe_series
from tabletrends.operators.setops import compare_tables, symmetric_difference
from tabletrends.operators.text import distinct_lines, word_counts

from plans import plan_text


@pytest.fixture(scope="module")
def hot_rows():
    rng = random.Random(5)
    rows = []
    for i in range(9000):
        key = "HOT" if i % 3 == 0 else f"k{rng.randint(0, 400)}"
        rows.append((key, 1960 + i % 64, rng.randint(0, 1000)))
    return rows


@pytest.fixture(scope="module")
def hot(spark, hot_rows):
    return spark.createDataFrame(hot_rows, "key string, Year int, value bigint").repartition(16)


def test_count_by_hot_key(spark, hot, hot_rows):
    got = {r.key: r["count"] for r in count_by(hot, "key").collect()}
    assert got == dict(Counter(k for k, _, _ in hot_rows))
    assert "partial_count" in plan_text(count_by(hot, "key"))


def test_fit_by_key_hot_key(spark, hot, hot_rows):
    lines = {r.key: r for r in fit_by_key(hot, "key", "Year", "value").collect()}
    xs = [y for k, y, _ in hot_rows if k == "HOT"]
    ys = [v for k, _, v in hot_rows if k == "HOT"]
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxx = sum((x - mx) ** 2 for x in xs)
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    assert lines["HOT"].points == n
    assert lines["HOT"].slope == pytest.approx(sxy / sxx, rel=1e-9)
    assert lines["HOT"].intercept == pytest.approx(my - sxy / sxx * mx, rel=1e-9)
    plan = plan_text(fit_by_key(hot, "key", "Year", "value"))
    assert "partial_regr_slope" in plan and "partial_regr_intercept" in plan


def test_copies_of_one_row_collapse(spark):
    # Made-up wide rows: one area row copied 3,000 times among 6,000 others.
    rows = [("Hot", "HOT", "1", "2")] * 3000 + [(f"n{i}", f"c{i}", str(i), None) for i in range(6000)]
    wide = spark.createDataFrame(rows, "country_name string, country_code string, y2000 string, y2001 string")
    wide = wide.repartition(12)
    assert dedupe_series(wide, "country_code").count() == 6001
    lines = spark.createDataFrame(
        [(1, "a b")] * 3000 + [(i, f"w{i} x") for i in range(2, 3002)], "line_id bigint, value string"
    ).repartition(12)
    counts = {r.word: r["count"] for r in word_counts(distinct_lines(lines)).collect()}
    assert counts["a"] == 1 and counts["x"] == 3000
    other = wide.where(F.col("country_code") != "c7")
    assert compare_tables(wide, other).first().reason == "row_count"
    assert [r.country_code for r in symmetric_difference(wide, other).collect()] == ["c7"]
