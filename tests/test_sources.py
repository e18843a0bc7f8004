"""Round trips through text and CSV files, views with bound parameters, keyed upserts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabletrends.operators.upsert import merge_into, read_keyed_table, write_keyed_table
from tabletrends.plans.text import write_lines_twice
from tabletrends.sources import read_lines, read_table, write_lines


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tabletrends-io-"), name)


def test_text_round_trip_keeps_blank_and_space_lines(spark, odd):
    lines = read_table(spark, odd, "corpus_lines").select("value")
    path = _fresh("lines")
    write_lines(lines, path)
    back = read_lines(spark, path, line_sep="\n")
    assert Counter(r.value for r in back.collect()) == Counter(r.value for r in lines.collect())


def test_made_up_text_round_trip(spark):
    values = ["", " ", "\t", "a  b ", "é", " x ", "\U0001F600"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    back = write_lines_twice(spark, df, _fresh("twice"))
    assert sorted(r.value for r in back.collect()) == sorted(values)


def test_second_write_replaces_first(spark):
    path = _fresh("replace")
    write_lines(spark.createDataFrame([("old",)] * 3, "value string"), path)
    write_lines(spark.createDataFrame([("new",)], "value string"), path)
    assert [r.value for r in read_lines(spark, path).collect()] == ["new"]


def test_upsert_merges_and_is_idempotent(spark):
    path = _fresh("keyed")
    target = spark.createDataFrame(
        [("a", 1, "x", 10), ("a", 2, "x", 20), ("b", 1, "y", 30)],
        "code string, year int, name string, value bigint",
    )
    updates = spark.createDataFrame(
        [("a", 2, "x2", None), ("c", 1, "z", 5)], "code string, year int, name string, value bigint"
    )
    write_keyed_table(target, path, bucket_key="code", buckets=4)
    expected = {("a", 1, "x", 10), ("a", 2, "x2", None), ("b", 1, "y", 30), ("c", 1, "z", 5)}
    for _ in range(2):
        merge_into(spark, path, updates, ["code", "year"], bucket_key="code")
        got = {tuple(r) for r in read_keyed_table(spark, path).select("code", "year", "name", "value").collect()}
        assert got == expected
    assert read_keyed_table(spark, path).where(F.col("code") == "b").count() == 1


def test_interrupted_upsert_leaves_the_table_as_it_was(spark, monkeypatch):
    path, schema = _fresh("keyed-stop"), "code string, value bigint"
    write_keyed_table(spark.createDataFrame([("a", 1), ("b", 2)], schema), path, bucket_key="code", buckets=2)
    updates = spark.createDataFrame([("a", 10), ("c", 3)], schema)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # the rows are written, their version is not listed
        patched.setattr(SparkSession, "createDataFrame", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_into(spark, path, updates, ["code"], bucket_key="code")
    assert {tuple(r) for r in read_keyed_table(spark, path).collect()} == {("a", 1), ("b", 2)}
    merge_into(spark, path, updates, ["code"], bucket_key="code")
    assert sorted(map(tuple, read_keyed_table(spark, path).collect())) == [("a", 10), ("b", 2), ("c", 3)]
