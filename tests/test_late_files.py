"""Hours that lack late lines, and their corrected counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from tabletrends.plans import late_files
from tabletrends.streaming.word_counts import LINE_SCHEMA

from oracle import assert_matches

HOUR = datetime(2026, 3, 1, 10)


def line(number, name, value, minutes, delay_hours):
    written = HOUR + timedelta(minutes=minutes)
    return (number, name, number, value, written, written + timedelta(hours=delay_hours))


def replayed(spark, tmp_path, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{tmp_path}/corpus_lines.parquet")
    report = late_files.late_file_replay(spark, str(tmp_path), output=f"{tmp_path}/replay")
    counts = spark.read.parquet(f"{tmp_path}/replay/counts")
    return sorted(map(tuple, report.collect())), sorted(map(tuple, counts.collect()))


def test_only_lacking_hours_are_counted_again(spark, tmp_path):
    late = line(3, "b", "a  c", 59, 7)  # three tokens, one of them empty
    rows = [
        line(1, "a", "a b", 0, 0), line(2, "a", "a", 30, 6),  # exactly six hours is in time
        late, late, line(4, "b", "   ", 5, 9), line(5, "c", "", 65, 48), line(6, "c", "z", 130, 0),
    ]
    report, counts = replayed(spark, tmp_path, rows)
    later = HOUR + timedelta(hours=1)
    assert report == [("b", HOUR, 1, 3, 6), ("c", later, 1, 1, 1)]
    assert counts == [(HOUR, "", 1), (HOUR, "a", 3), (HOUR, "b", 1), (HOUR, "c", 1), (later, "", 1)]


def test_corrections_replace_whole_hours(spark):
    counts = spark.createDataFrame([(HOUR, "a", 2), (HOUR, "b", 1), (HOUR + timedelta(hours=2), "z", 1)], late_files.COUNTS)
    corrections = spark.createDataFrame([(HOUR, "a", 3)], late_files.COUNTS)
    found = late_files.with_corrections(counts, corrections)
    assert sorted(map(tuple, found.collect())) == [(HOUR, "a", 3), (HOUR + timedelta(hours=2), "z", 1)]


def test_nothing_late(spark, tmp_path):
    assert replayed(spark, tmp_path, [line(1, "a", "a b", 0, 1)]) == ([], [])


def test_matches_duckdb(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches(late_files.late_file_replay(spark, folder), folder, late_files.LATE_FILE_REPLAY_SQL)
