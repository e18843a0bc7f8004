"""Repaired series, robust lines and periods of steady growth."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabletrends.plans import population_repair as jobs

from oracle import assert_matches


@pytest.fixture
def wide(spark, tmp_path):
    """Writes made-up series, one list of year cells each, and returns the folder."""

    def write(**series):
        years = len(next(iter(series.values())))
        schema = ", ".join(["country_name string", "country_code string", *(f"y{2000 + k} string" for k in range(years))])
        rows = [(f"name {code}", code, *[None if v is None else str(v) for v in cells]) for code, cells in series.items()]
        spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{tmp_path}/population_wide.parquet")
        return str(tmp_path)

    return write


def test_repaired_series(spark, wide):
    huge = 2**63 - 2
    folder = wide(
        A=[None, 100, 0, 103, 900, 104, None], B=[0, None, "x", -5, None, "..", 0], C=[huge, None, huge - 1, 1, None, None, 5],
    )
    found = {}
    for r in jobs.population_series_repair(spark, folder).orderBy("country_code", "Year").collect():
        found.setdefault(r["country_code"], []).append((r["Population"], r["status"][0]))
    assert found["A"] == [(None, "u"), (100, "k"), (102, "f"), (103, "k"), (104, "f"), (104, "k"), (None, "u")]
    assert found["B"] == [(None, "u")] * 7
    assert found["C"] == [(huge, "k"), (huge, "f"), (huge - 1, "k"), (1, "k"), (2, "f"), (4, "f"), (5, "k")]


def test_lines_ignore_wrong_years(spark, wide):
    line = [1000 + 10 * k for k in range(9)]
    folder = wide(A=[*line[:4], 999_999, *line[5:]], B=[None] * 4 + [7] + [0] * 4, C=[None] * 9)
    found = {r[0]: tuple(r)[1:] for r in jobs.robust_area_trends(spark, folder).collect()}
    assert found == {"A": (10.0, 1000.0 - 20_000, 9), "B": (0.0, 7.0, 1), "C": (None, None, 0)}


def every_cut(n, least):
    """All ways to cut n points into periods of ``least`` points or more."""
    if n < 2 * least:
        return [[n]]
    return [[n]] + [[*cut, n - k] for k in range(least, n - least + 1) for cut in every_cut(k, least) if min(cut) >= least]


def test_periods_are_the_best_of_all():
    rng = np.random.default_rng(1)
    for _ in range(30):
        years = np.sort(rng.choice(np.arange(1960, 2024), 13, replace=False)).astype(float)
        values = np.cumsum(rng.choice([0.0, 0.1, -0.1], 13)) + rng.normal(0, 0.02, 13)

        def cost(cut):
            total, at = 0.02 * (len(cut) - 1), 0
            for size in cut:
                x, y = years[at : at + size], values[at : at + size]
                total += ((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum()
                at += size
            return total

        found = jobs.steady_periods(years, values, 0.02, 3)
        assert cost([b - a for a, b, _ in found]) == pytest.approx(min(map(cost, every_cut(13, 3))), abs=1e-9)
        for a, b, slope in found:
            assert slope == pytest.approx(np.polyfit(years[a:b], values[a:b], 1)[0], abs=1e-9)


def test_periods_of_growth(spark, wide):
    grows = [round(1e9 * 1.03**k) for k in range(10)]
    folder = wide(A=[*grows, *[round(grows[-1] * 0.95**k) for k in range(1, 11)]], B=[5] + [None] * 19, C=[None] * 20)
    found = sorted(map(tuple, jobs.area_trend_segments(spark, folder).collect()))
    assert [row[:2] for row in found] == [("A", 2000), ("A", 2010), ("B", 2000)] or found[1][1] == 2009
    assert [row[4] for row in found] == [pytest.approx(3, abs=1e-4), pytest.approx(-5, abs=1e-4), 0.0]
    assert found[2] == ("B", 2000, 2000, 1, 0.0) and sum(row[3] for row in found) == 21


def test_jobs_match_duckdb(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches(jobs.population_series_repair(spark, folder), folder, jobs.POPULATION_SERIES_REPAIR_SQL)
        assert_matches(jobs.robust_area_trends(spark, folder), folder, jobs.ROBUST_AREA_TRENDS_SQL)
        segments = jobs.area_trend_segments(spark, folder).collect()
        assert segments and all(math.isfinite(r["growth_percent"]) for r in segments)
