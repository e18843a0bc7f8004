"""Shards over virtual slots: sizes, positions, versions and small moves."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from tabletrends.llm.queries import document_shards
from tabletrends.llm.sharding import SLOTS, balanced, read_map, save_map, sharded

SCHEMA = "doc_id long, text string, id string, slot string, shard string, part string"


def table(spark, texts):
    rows = [(k, text, "id", "slot", "shard", "part") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_shard(rows):
    found = defaultdict(list)
    for row in rows:
        found[row["shard"]].append(row)
    return found


def test_sizes_and_positions(spark):
    texts = ["é" * (k % 90) for k in range(6000)] + [None, "", " ", "x" * 9000, *["again"] * 3000]
    docs = table(spark, texts).repartition(7)
    rows = sharded(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        raw = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
    shards = by_shard(rows)
    sums = [sum(r["size"] for r in shards[s]) for s in range(16)]
    assert max(sums) - min(sums) < 0.01 * sum(sums) / 16
    for inside in shards.values():
        assert sorted(r["position"] for r in inside) == list(range(len(inside)))


def test_odd_rows(spark):
    rows = [(None, f"text {k}") for k in range(500)] + [(7, "same")] * 40
    found = sharded(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    assert len(found) == 540
    assert len({r["shard"] for r in found if r["doc_id"] == 7}) == 1
    assert {r["shard"] for r in found if r["doc_id"] is None} == {0, 1, 2, 3}
    assert sharded(table(spark, [])).count() == 0


def test_an_edited_map_moves_few_slots(spark, tmp_path):
    sizes = [100 + k % 37 for k in range(SLOTS)]
    first = balanced(sizes, 16)
    assert balanced(sizes, 16, first) == first
    grown = balanced(sizes, 17, first)
    moved = [k for k in range(SLOTS) if grown[k] != first[k]]
    assert all(grown[k] == 16 for k in moved) and len(moved) < SLOTS / 15
    fewer = balanced(sizes, 15, first)
    assert set(fewer) == set(range(15))
    assert sum(a != b for a, b in zip(fewer, first, strict=True)) < SLOTS / 14
    sums = [sum(s for s, shard in zip(sizes, grown, strict=True) if shard == k) for k in range(17)]
    assert max(sums) < 1.01 * sum(sums) / 17

    folder = str(tmp_path / "map")
    save_map(spark, first, folder, 1)
    save_map(spark, grown, folder, 2)
    assert read_map(spark, folder) == (2, grown)
    assert read_map(spark, folder, 1) == (1, first)


def test_the_saved_map_is_used_and_edited(spark, tmp_path):
    folder = str(tmp_path / "map")
    save_map(spark, [0] * SLOTS, folder, 1)
    docs = table(spark, ["some text"] * 2000)
    first = {r["doc_id"]: r["shard"] for r in sharded(docs, 2, folder).collect()}
    assert read_map(spark, folder)[0] == 2
    assert {r["doc_id"]: r["shard"] for r in sharded(docs, 2, folder).collect()} == first
    assert read_map(spark, folder)[0] == 2
    assert sum(first.values()) == pytest.approx(1000, abs=30)


def test_query_on_odd_tables(spark, odd):
    rows = document_shards(spark, odd).collect()
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert len(rows) == docs.count()
    assert {r["law"] for r in rows} == {"bytes"} and {r["grown_shard"] for r in rows} == {None}
    for inside in by_shard(rows).values():
        assert sorted(r["slot"] for r in inside) == list(range(len(inside)))
