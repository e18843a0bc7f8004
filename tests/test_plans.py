"""Every job with a DuckDB statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import re

import pytest

from tabletrends.plans import persons, population, population_review, releases, text

from oracle import duckdb_rows

# Jobs that print numbers: compared number by number, since the last printed
# digit may differ between Java's and C's rounding of the same double.
PRINTED = [
    (population, "trend_equations", "TREND_EQUATIONS_SQL"),
    (population, "population_trend_report", "POPULATION_TREND_REPORT_SQL"),
    (population, "population_trends", "POPULATION_TRENDS_SQL"),
]


def _ids(cases):
    return [job for _, job, _ in cases]


_NUMBER = re.compile(r"-?[0-9]+\.[0-9]+")


def _split_printed(row):
    out = []
    for value in row:
        if isinstance(value, str) and ": y = " in value:
            out.append(_NUMBER.sub("#", value))
            out.extend(float(x) for x in _NUMBER.findall(value))
        else:
            out.append(value)
    return tuple(out)


@pytest.mark.parametrize("module,job,statement", PRINTED, ids=_ids(PRINTED))
def test_printed_jobs_match_duckdb(spark, sf001, module, job, statement):
    df = getattr(module, job)(spark, sf001)
    names, expected = duckdb_rows(sf001, getattr(module, statement))
    assert df.columns == names
    got = sorted((_split_printed(tuple(r)) for r in df.collect()), key=repr)
    want = sorted((_split_printed(r) for r in expected), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1.5e-4)
            else:
                assert a == b


def test_release_summary_agrees_with_area_and_cell_jobs(spark, odd):
    summary = {r.change: (r.areas, r.cells) for r in releases.release_change_summary(spark, odd).collect()}
    areas = releases.release_area_changes(spark, odd)
    cells = releases.release_cell_revisions(spark, odd).groupBy("country_code").count()
    joined = areas.join(cells, "country_code", "left").fillna(0, ["count"])
    expected = {
        r.change: (r.areas, r.cells)
        for r in joined.groupBy("change").agg({"*": "count", "count": "sum"})
        .withColumnRenamed("count(1)", "areas")
        .withColumnRenamed("sum(count)", "cells")
        .collect()
    }
    assert summary == expected


def test_prefixed_year_columns_keep_values(spark, odd):
    table = population.prefixed_year_columns(spark, odd)
    wide = spark.read.parquet(f"{odd}/population_wide.parquet")
    assert table.columns[:3] == ["country_name", "country_code", "population_y1960"]
    assert sorted(map(str, map(tuple, table.collect()))) == sorted(map(str, map(tuple, wide.collect())))
