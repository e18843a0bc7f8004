"""Jobs on small made-up tables with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tabletrends.plans import persons, population_review, releases, text
from tabletrends.streaming import landing_delays, late_lines, start_landing_delay_stream
from tabletrends.streaming.word_counts import LINE_SCHEMA


@pytest.fixture
def tables(spark, tmp_path):
    """Writes made-up tables to a folder and returns the folder."""

    def write(**named):
        for name, (schema, rows) in named.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


WIDE = "country_name string, country_code string, y2000 string, y2001 string"


@pytest.fixture
def two_releases(tables):
    same, gone = ("Same", "S", "1", None), ("Gone", "G", "5", "6")
    old = [same, same, gone, ("Before", "N", "1", "2"), ("Cell", "C", "7", None), (None, "Z", "1", "1")]
    new = [same, ("New", "A", "8", "9"), ("After", "N", "1", "3"), ("Cell", "C", "7.0", "4"), (None, "Z", "1", "1")]
    return tables(population_wide=(WIDE, old), population_release=(WIDE, new + new[3:4]))


def test_area_changes_between_releases(spark, two_releases):
    assert rows_of(releases.release_area_changes(spark, two_releases)) == [
        ("A", "added", None, "New"),
        ("C", "revised", "Cell", "Cell"),
        ("G", "removed", "Gone", None),
        ("N", "renamed", "Before", "After"),
    ]


def test_cell_revisions_between_releases(spark, two_releases):
    assert rows_of(releases.release_cell_revisions(spark, two_releases)) == [
        ("C", 2000, "7", "7.0"), ("C", 2001, None, "4"), ("N", 2001, "2", "3"),
    ]


def test_adults_by_country(spark, tables):
    people = [(1, "a", 18, "FR"), (2, "b", 19, "FR"), (2, "b", 19, "FR"), (3, None, None, "FR"), (4, "d", -1, None)]
    folder = tables(people=("person_id long, NAME string, AGE int, COUNTRY string", people))
    assert rows_of(persons.adults_by_country(spark, folder)) == [("FR", 4, 2, 1, 1), (None, 1, 0, 1, 0)]


def line(line_id, file_name, value, written=datetime(2026, 3, 1), received=datetime(2026, 3, 1)):
    return (line_id, file_name, 1, value, written, received)


def test_words_per_file_and_keywords(spark, tables):
    lines = [line(1, "f", "a a  b "), line(1, "f", "a a  b "), line(2, "g", "a c"), line(3, "h", "   ")]
    folder = tables(corpus_lines=(LINE_SCHEMA, lines))
    assert rows_of(text.word_count_per_file(spark, folder)) == [
        ("f", "", 2), ("f", "a", 4), ("f", "b", 2), ("g", "a", 1), ("g", "c", 1),
    ]
    # 3 files: a is in two of them (ln 4/3 = 0.288), b and c in one (ln 2 = 0.693).
    keywords = [row[:5] for row in rows_of(text.file_keywords(spark, folder))]
    assert keywords == [("f", 1, "b", 1, 1), ("f", 2, "a", 2, 2), ("g", 1, "c", 1, 1), ("g", 2, "a", 1, 2)]


def test_population_jumps(spark, tables):
    schema = "country_name string, country_code string, " + ", ".join(f"y{y} string" for y in range(2000, 2006))
    rows = [
        ("example", "A", "100", "0", "101", "150", "151", None),
        ("gap", "B", "100", None, "120", None, None, "x"),  # exactly 10 % a year of the larger value is allowed
        ("edge", "C", "0", "100", "100", "0", "0", "-9223372036854775808"),
    ]
    found = population_review.population_jumps(spark, tables(population_wide=(schema, rows)))
    assert rows_of(found) == [
        ("A", 2001, "spike", 0, 100), ("A", 2003, "shift", 150, 101),
        ("C", 2001, "shift", 100, 0), ("C", 2003, "shift", 0, 100), ("C", 2005, "shift", -(2**63), 0),
    ]


def test_landing_delays_after_a_restart(spark, tmp_path):
    at = lambda day, hour, second=0: datetime(2026, 3, day, hour, 0, second)
    args = [f"{tmp_path}/{name}" for name in ("landing", "landings", "late", "checkpoint")]
    first = [line(1, "f", "a", at(1, 0), at(1, 6)), line(2, "f", "b", at(1, 0), at(1, 6))]  # exactly 6 hours
    then = [*first, line(3, "g", "c", at(1, 4), at(1, 10, 1)), line(4, "g", "d", at(1, 23), at(2, 0))]
    for name, lines in (("a", first), ("b", then), ("c", then)):
        spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(f"{args[0]}/{name}")
        start_landing_delay_stream(spark, *args).awaitTermination()
    assert rows_of(landing_delays(spark, args[1])) == [
        (date(2026, 3, 1), 2, 21600.0, 21600.5, 21601.0, 3, 1),
        (date(2026, 3, 2), 1, 3600.0, 3600.0, 3600.0, 1, 0),
    ]
    assert rows_of(late_lines(spark, args[2])) == [(date(2026, 3, 1), 3)]
