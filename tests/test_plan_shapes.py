"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import glob
import re

import pytest

from tabletrends.plans import persons, population, releases, text

from plans import plan_text


def _shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange\s*$", plan, flags=re.M))


def test_year_over_year_has_one_shuffle(spark, sf001):
    plan = plan_text(population.population_year_over_year(spark, sf001))
    assert _shuffles(plan) == 1
    assert "Window" not in plan


def test_lagged_population_needs_the_window_shuffle(spark, sf001):
    plan = plan_text(population.lagged_population(spark, sf001))
    assert "Window" in plan


def test_word_counts_read_only_the_text(spark, sf001):
    plan = plan_text(text.word_frequencies(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan
    assert _shuffles(plan) == 1
    assert "partial_count" in plan
    assert "hashpartitioning(word" in plan


def test_people_counts_prune_columns(spark, sf001):
    plan = plan_text(persons.people_by_country(spark, sf001))
    assert "ReadSchema: struct<COUNTRY:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        text.word_frequencies,
        text.words_by_count,
        persons.person_text_report,
        persons.parse_person_lines,
        population.population_year_over_year,
        population.population_trends,
        releases.release_cell_revisions,
        releases.compare_population_releases,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_column_jobs(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "Python" not in plan.replace("applySchemaToPythonRDD", "")


def test_registered_function_runs_through_arrow(spark, sf001):
    plan = plan_text(persons.adult_flag_udf(spark, sf001))
    assert "ArrowEvalPython" in plan


def test_trends_job_reads_the_wide_table_once(spark, sf001):
    df = population.population_trends(spark, sf001)
    df.collect()
    plan = plan_text(df, "simple")
    assert "ReusedExchange" in plan


def test_ranked_words_are_not_sorted_twice(spark, sf001):
    plan = plan_text(text.words_by_count(spark, sf001))
    assert "rangepartitioning(rank" not in plan


def test_trend_report_pushes_the_chosen_codes_into_the_scan(spark, sf001):
    plan = plan_text(population.population_trend_report(spark, sf001))
    assert re.search(r"PushedFilters: \[In\(country_code, \[[^]]+\]\)\]", plan)
    assert "Join" not in plan



@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_word_count_rows_and_saved_file_follow_the_order(spark, sf001, tmp_path, coalesce):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, coalesce)
    try:
        out = str(tmp_path / "counts")
        result = text.word_count(spark, sf001, output=out)
        rows = [(r.word, r["count"]) for r in result.collect()]
        parts = result.rdd.getNumPartitions()
    finally:
        spark.conf.set(key, before)
    if coalesce == "false":
        assert parts > 1
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0].encode()))
    lines = []
    for part in sorted(glob.glob(out + "/part-*")):
        with open(part, encoding="utf-8", newline="\n") as handle:
            lines += handle.read().split("\n")[:-1]
    assert lines == [f"({w},{c})" for w, c in rows]
    assert "rangepartitioning" not in plan_text(text.word_count(spark, sf001))
