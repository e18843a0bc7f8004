"""A history of releases gives every release back, however it was built."""

from __future__ import annotations

import pytest

from tabletrends.operators.history import add_release, as_of, read_history, start_history
from tabletrends.plans import releases

from oracle import assert_matches

ROWS = "area string, year int, people bigint"


def table(spark, *rows):
    return spark.createDataFrame(list(rows), ROWS)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_runs_of_equal_values(spark, tmp_path):
    path = f"{tmp_path}/history"
    steps = [
        table(spark, ("A", 1, 5), ("B", 1, None), ("C", 1, 1)),
        table(spark, ("A", 1, 5), ("B", 1, None), ("D", 1, 4)),  # C is gone
        table(spark, ("A", 1, 6), ("B", 1, 0), ("C", 1, 1), ("D", 1, 4)),  # C is back with its old value
        table(spark),
        table(spark, ("A", 1, 6)),
    ]
    start_history(spark, path)
    assert read_history(spark, path, ROWS).count() == 0
    for number, release in enumerate(steps, 1):
        add_release(path, release, number, ["area", "year"], "people")
        add_release(path, release, number, ["area", "year"], "people")  # repeated: changes nothing
    history = read_history(spark, path, ROWS)
    assert rows_of(history) == [
        ("A", 1, 5, 1, 2), ("A", 1, 6, 3, 3), ("A", 1, 6, 5, 5), ("B", 1, 0, 3, 3), ("B", 1, None, 1, 2),
        ("C", 1, 1, 1, 1), ("C", 1, 1, 3, 3), ("D", 1, 4, 2, 3),
    ]
    for number, release in enumerate(steps, 1):
        assert rows_of(as_of(history, number)) == rows_of(release)
    with pytest.raises(ValueError, match="cannot follow"):
        add_release(path, steps[0], 9, ["area", "year"], "people")


def test_releases_match_duckdb(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches(releases.population_release_history(spark, folder), folder, releases.POPULATION_RELEASE_HISTORY_SQL)
