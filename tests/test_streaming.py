"""Streaming jobs: results after a stop and a restart equal the batch results."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tabletrends.operators.text import tokenize
from tabletrends.plans import persons as person_plans
from tabletrends.plans import text as text_plans
from tabletrends.sources import read_table
from tabletrends.streaming import (
    parsed_records,
    quarantined_lines,
    start_person_parse_stream,
    start_windowed_word_count_stream,
    start_word_count_stream,
    windowed_word_count_table,
    word_count_table,
)
from tabletrends.streaming.word_counts import LINE_SCHEMA


def _land_by_week(spark, lines, landing, weeks):
    """Write the lines of each listed week (of received_at) as its own file, in order."""
    week = F.date_trunc("week", "received_at")
    for i, start in enumerate(weeks):
        part = lines.where(week == F.lit(start)).coalesce(1)
        part.write.parquet(f"{landing}/w{i:04d}")


def test_word_count_stream_survives_restart(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-words-")
    lines = read_table(spark, odd, "corpus_lines")
    week = F.date_trunc("week", "received_at")
    weeks = [r[0] for r in lines.select(week.alias("w")).distinct().orderBy("w").collect()]
    half = len(weeks) // 2
    _land_by_week(spark, lines, base + "/landing/a", weeks[:half])
    args = (spark, base + "/landing", base + "/counts", base + "/checkpoint")
    start_word_count_stream(*args, max_files_per_trigger=3).awaitTermination()
    partial = word_count_table(spark, base + "/counts", threshold=None).count()
    assert partial > 0
    # The rest lands after the stop; the last week of the first part lands again.
    _land_by_week(spark, lines, base + "/landing/b", weeks[half:])
    again = lines.where(week == F.lit(weeks[half - 1]))
    again.coalesce(1).write.parquet(base + "/landing/c")
    start_word_count_stream(*args, max_files_per_trigger=2).awaitTermination()
    got = {r.word: r["count"] for r in word_count_table(spark, base + "/counts").collect()}
    want = {r.word: r["count"] for r in text_plans.word_count_distinct_lines(spark, odd).collect()}
    assert got == want


def test_windowed_word_count_counts_timely_lines(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-windows-")
    lines = read_table(spark, sf0001, "corpus_lines")
    week = F.date_trunc("week", "received_at")
    weeks = [r[0] for r in lines.select(week.alias("w")).distinct().orderBy("w").collect()]
    _land_by_week(spark, lines, base + "/landing", weeks)
    start_windowed_word_count_stream(
        spark, base + "/landing", base + "/counts", base + "/checkpoint",
        lateness="3650 days", max_files_per_trigger=4,
    ).awaitTermination()
    counts = windowed_word_count_table(spark, base + "/counts")
    # With a lateness longer than the data's span nothing is late: the total over all
    # windows equals the token count over distinct lines.
    distinct = lines.dropDuplicates(["line_id"])
    assert counts.agg(F.sum("count")).first()[0] == tokenize(distinct).count()
    assert counts.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_person_parse_stream_survives_restart(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-persons-")
    lines = read_table(spark, odd, "person_lines")
    cuts = lines.approxQuantile("line_id", [0.25, 0.5, 0.75], 0.0)
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        part = lines
        if lo is not None:
            part = part.where(F.col("line_id") > F.lit(int(lo)))
        if hi is not None:
            part = part.where(F.col("line_id") <= F.lit(int(hi)))
        parts.append(part)
    args = (spark, base + "/landing", base + "/records", base + "/quarantine", base + "/checkpoint")
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{base}/landing/p{i}")
    start_person_parse_stream(*args, max_files_per_trigger=1).awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{base}/landing/p{i}")
    start_person_parse_stream(*args, max_files_per_trigger=1).awaitTermination()
    records = Counter(map(tuple, parsed_records(spark, base + "/records").collect()))
    quarantine = Counter(map(tuple, quarantined_lines(spark, base + "/quarantine").collect()))
    assert records == Counter(map(tuple, person_plans.parse_person_lines(spark, odd).collect()))
    assert quarantine == Counter(map(tuple, person_plans.person_lines_quarantine(spark, odd).collect()))
    assert max(records.values()) == 1 and max(quarantine.values()) == 1
    assert os.path.isdir(base + "/checkpoint")


def test_windowed_word_count_drops_lines_that_land_too_late(spark):
    base = tempfile.mkdtemp(prefix="stream-late-")

    def land(name, rows):
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{base}/landing/{name}")

    t = datetime
    # Made-up landed lines: (line_id, file, line_no, value, written_at, received_at).
    land("a", [
        (1, "f1", 1, "alpha beta", t(2026, 3, 1, 10, 5), t(2026, 3, 1, 10, 10)),
        (2, "f1", 2, "alpha", t(2026, 3, 1, 12, 30), t(2026, 3, 1, 12, 40)),
    ])
    args = (spark, base + "/landing", base + "/counts", base + "/checkpoint")
    start_windowed_word_count_stream(*args, lateness="6 hours", max_files_per_trigger=1).awaitTermination()
    land("b", [
        (3, "f2", 1, "gamma", t(2026, 3, 1, 3, 0), t(2026, 3, 1, 13, 0)),
        (4, "f2", 2, "alpha delta", t(2026, 3, 1, 11, 15), t(2026, 3, 1, 13, 0)),
    ])
    start_windowed_word_count_stream(*args, lateness="6 hours", max_files_per_trigger=1).awaitTermination()
    got = {
        (r.window_start.hour, r.word): r["count"]
        for r in windowed_word_count_table(spark, base + "/counts").collect()
    }
    assert got == {
        (10, "alpha"): 1,
        (10, "beta"): 1,
        (12, "alpha"): 1,
        (11, "alpha"): 1,
        (11, "delta"): 1,
    }


def test_word_count_stream_counts_a_line_that_lands_late_once(spark):
    base = tempfile.mkdtemp(prefix="stream-late-line-")
    day = [datetime(2026, 3, 1, hour) for hour in range(24)]
    args = (spark, base + "/landing", base + "/counts", base + "/checkpoint")
    # Made-up landed lines; the third lands behind the others after a restart, then again.
    for name, row in [
        ("a", (1, "f1", 1, "early word", day[9], day[10])), ("b", (2, "f2", 1, "word", day[14], day[15])),
        ("c", (3, "f3", 1, "late word", day[10], day[11])), ("d", (3, "f3", 1, "late word", day[10], day[11])),
    ]:
        spark.createDataFrame([row], LINE_SCHEMA).write.parquet(f"{base}/landing/{name}")
        start_word_count_stream(*args).awaitTermination()
    got = {r.word: r["count"] for r in word_count_table(spark, base + "/counts", threshold=None).collect()}
    assert got == {"early": 1, "word": 3, "late": 1}
