"""Neighbouring words, and phrases found through the stored index."""

from __future__ import annotations

import pytest

from tabletrends.operators.postings import add_lines, find_phrases
from tabletrends.plans import phrases as jobs

from oracle import assert_matches

LINES = "line_id long, file_name string, line_no long, value string"


@pytest.fixture(scope="module")
def lines(spark):
    texts = ["a a a b", "a  b", "b a", "", "  ", "A a,b", "c a b a b", "one"]
    return spark.createDataFrame([(k, f"f{k % 2}", k, text) for k, text in enumerate(texts)], LINES)


def found(spark, path, *phrases):
    return sorted((r["phrase"], r["line_id"], r["occurrences"]) for r in find_phrases(spark, path, phrases).collect())


def test_phrases_are_found_however_lines_land(spark, lines, tmp_path):
    once, grown = f"{tmp_path}/once", f"{tmp_path}/grown"
    add_lines(lines, once)
    for part in ("line_id < 3", "line_id >= 2", "line_id = 0"):  # some lines land twice
        add_lines(lines.where(part), grown)
    for path in (once, grown):
        assert found(spark, path, "a a", " a   b", "a b") == [("a a", 0, 2), ("a b", 0, 1), ("a b", 1, 1), ("a b", 6, 2)]
        assert found(spark, path, "one", "b c", "a b a") == [("a b a", 6, 1), ("one", 7, 1)]
        assert found(spark, path, "", "nowhere") == []


def test_pairs_of_neighbours(lines):
    counts = {tuple(r)[:2]: r["count"] for r in jobs.pair_counts(lines.union(lines)).collect()}
    assert counts == {("a", "a"): 2, ("a", "b"): 4, ("b", "a"): 2, ("A", "a,b"): 1, ("c", "a"): 1}


def test_jobs_match_duckdb(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches(jobs.word_collocations(spark, folder), folder, jobs.WORD_COLLOCATIONS_SQL)
        assert_matches(jobs.corpus_phrase_search(spark, folder), folder, jobs.CORPUS_PHRASE_SEARCH_SQL)


def test_a_frequent_word_is_written_by_as_many_tasks_as_its_size_asks_for(spark, tmp_path):
    lines = spark.range(0, 60_000, 1, 24).selectExpr("id line_id", "'f' file_name", "id line_no", "'the the' value")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        add_lines(lines, str(tmp_path / "index"))
    finally:
        spark.conf.set(size, before)
    assert len(list(tmp_path.glob("index/bucket=*/*.parquet"))) > 8
    assert find_phrases(spark, str(tmp_path / "index"), ["the the"]).count() == 60_000
