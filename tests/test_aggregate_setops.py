"""Counts, thresholds, ranks, previews, set operations and table comparison."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tabletrends.operators.aggregate import (
    count_by,
    first_keys,
    global_rank,
    having_above,
    preview,
    row_count,
    sort_by_count,
)
from tabletrends.operators.setops import (
    compare_tables,
    difference,
    symmetric_difference,
    union_all,
)


def test_having_above_is_strict(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 6)], "word string, count bigint")
    assert [r.word for r in having_above(counts).collect()] == ["b"]


def test_count_by_keeps_null_group_and_copies(spark):
    df = spark.createDataFrame([("x",), ("x",), (None,), ("X",), ("x ",)], "k string")
    got = {r.k: r["count"] for r in count_by(df, "k").collect()}
    assert got == {"x": 2, None: 1, "X": 1, "x ": 1}
    assert row_count(df).first().n == 5


def test_sort_by_count_breaks_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 6), ("a", 6), ("c", 9), ("B", 6)], "word string, count bigint")
    assert [r.word for r in sort_by_count(counts).collect()] == ["c", "B", "a", "b"]


def test_global_rank_equals_brute_force(spark):
    rng = random.Random(7)
    rows = [(f"w{i}", rng.randint(1, 40)) for i in range(3000)]
    df = spark.createDataFrame(rows, "word string, count bigint").repartition(13)
    ranked = global_rank(df, [F.col("count").desc(), F.col("word").asc()])
    got = {r.word: r["rank"] for r in ranked.collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {w: i + 1 for i, (w, _) in enumerate(expected)}


def test_global_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "word string, count bigint")
    assert global_rank(df, [F.col("count").desc(), F.col("word")]).count() == 0


def test_first_keys_and_preview(spark):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3), ("a", 4)], "k string, v int")
    assert [r.k for r in first_keys(df, "k").collect()] == ["a", "b"]
    assert [r.v for r in preview(df, 2, [F.col("v").desc()]).collect()] == [4, 3]
    assert preview(df, 10).count() == 4


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(2,), (3,), (None,)], "x int")
    assert sorted(r.x for r in difference(a, b).collect()) == [1]
    assert union_all(a, b).count() == 7
    ab = sorted((r.x for r in symmetric_difference(a, b).collect()), key=str)
    ba = sorted((r.x for r in symmetric_difference(b, a).collect()), key=str)
    assert ab == ba == [1, 3]


def _reason(spark, a, b, **kwargs):
    row = compare_tables(a, b, **kwargs).first()
    assert row.equal == (row.reason is None)
    return row.reason


def test_compare_tables_reasons(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    assert _reason(spark, base, spark.createDataFrame([(1,)], "x int")) == "field_count"
    assert _reason(spark, base, spark.createDataFrame([(1, "a")], "x int, z string")) == "name"
    assert _reason(spark, base, spark.createDataFrame([(1, 1)], "x int, y int")) == "type"
    strict = spark.createDataFrame(
        [(1, "a"), (2, "b")],
        StructType([StructField("x", IntegerType(), False), base.schema["y"]]),
    )
    assert _reason(spark, base, strict) is None
    assert _reason(spark, base, strict, compare_nullable=True) == "nullable"
    tagged = base.withMetadata("y", {"comment": "name"})
    assert _reason(spark, base, tagged) == "metadata"
    assert _reason(spark, base, base.limit(1)) == "row_count"
    assert _reason(spark, base, spark.createDataFrame([(1, "a"), (3, "b")], "x int, y string")) == "values"
    assert _reason(spark, base, base.orderBy(F.col("x").desc())) is None


def test_compare_tables_uses_sets_after_counts(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    assert _reason(spark, a, b) is None
    nulls = spark.createDataFrame([(None,), (1,)], "x int")
    assert _reason(spark, nulls, nulls) is None


@pytest.mark.parametrize("n", [0, 1])
def test_compare_tables_small_inputs(spark, n):
    a = spark.createDataFrame([(i,) for i in range(n)], "x int")
    assert _reason(spark, a, a) is None


def test_rank_order_survives_many_partitions(spark):
    rng = random.Random(3)
    rows = [(f"w{i}", rng.randint(1, 25)) for i in range(5000)]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = spark.createDataFrame(rows, "word string, count bigint").repartition(11)
        ranked = global_rank(df, [F.col("count").desc(), F.col("word").asc()]).sortWithinPartitions("rank")
        assert ranked.rdd.getNumPartitions() > 1
        assert [r["rank"] for r in ranked.collect()] == list(range(1, len(rows) + 1))
    finally:
        spark.conf.set(key, before)
