"""Column matching, unpivot and the year-over-year table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabletrends.operators.reshape import prefix_columns, select_matching, unpivot_years
from tabletrends.operators.series import (
    cast_columns,
    fill_numeric,
    series_cells,
    with_previous,
    year_over_year,
)


def test_select_matching_is_whole_name_and_case_sensitive(spark):
    df = spark.createDataFrame([("value1", "value2")], "A string not null, b string not null")
    assert select_matching(df, "[A-Z]").columns == ["A"]
    assert select_matching(df, "1").columns == []


def test_prefix_columns(spark):
    df = spark.createDataFrame([("x", "1", "2")], "`Country Name` string, `2020` string, `2021` string")
    assert prefix_columns(df).columns == ["Country Name", "year_2020", "year_2021"]


def test_unpivot_years_keeps_labels_and_nulls(spark):
    df = spark.createDataFrame(
        [("France", 10.0, 20.0, 30.0), ("Arvel", 1.0, None, 3.0)],
        "`Country Name` string, year_2020 double, year_2021 double, year_2022 double",
    )
    long = unpivot_years(df, key="Country Name", pattern="year_[0-9]{4}")
    assert long.columns == ["Country Name", "Year", "Population"]
    rows = sorted((r[0], r[1], r[2]) for r in long.collect())
    assert rows == [
        ("Arvel", "2020", 1.0),
        ("Arvel", "2021", None),
        ("Arvel", "2022", 3.0),
        ("France", "2020", 10.0),
        ("France", "2021", 20.0),
        ("France", "2022", 30.0),
    ]


def test_unpivot_without_year_columns_fails_clearly(spark):
    df = spark.createDataFrame([("x",)], "name string")
    with pytest.raises(ValueError):
        unpivot_years(df, key="name")


@pytest.fixture()
def small_wide(spark):
    # Three made-up areas; B has a missing year, C a zero; D is a copy of A's row.
    return spark.createDataFrame(
        [
            ("A", "a", "10", "20", "40"),
            ("B", "b", "10", None, "30"),
            ("C", "c", "5", "0", "10"),
            ("A", "a", "10", "20", "40"),
        ],
        "country_name string, country_code string, y2020 string, y2021 string, y2022 string",
    )


def test_year_over_year_small_series(spark, small_wide):
    rows = year_over_year(small_wide).orderBy("country_code", "Year").collect()
    got = [
        (r.country_code, r.Year, r.Population, r.population_previous_year, r.population_change, r.change_percent)
        for r in rows
    ]
    assert got == [
        ("a", 2020, 10, None, 0.0, 0.0),
        ("a", 2021, 20, "10", 10.0, 50.0),
        ("a", 2022, 40, "20", 20.0, 50.0),
        ("b", 2020, 10, None, 0.0, 0.0),
        ("b", 2021, 0, "10", 0.0, 0.0),
        ("b", 2022, 30, None, 0.0, 0.0),
        ("c", 2020, 5, None, 0.0, 0.0),
        ("c", 2021, 0, "5", -5.0, 0.0),
        ("c", 2022, 10, "0", 10.0, 100.0),
    ]


def test_year_over_year_without_fill_keeps_nulls(spark, small_wide):
    rows = year_over_year(small_wide, fill=None).where("country_code = 'c' AND Year = 2021").first()
    assert rows.population_change == -5.0 and rows.change_percent is None


def test_wide_previous_equals_window_lag(spark, sf0001):
    wide = spark.read.parquet(os.path.join(sf0001, "population_wide.parquet"))
    cells = series_cells(wide.dropDuplicates(["country_code"]), ["country_code"])
    by_window = with_previous(cells, "country_code", "Year", "cell", "lagged")
    mismatches = by_window.where(~F.col("lagged").eqNullSafe(F.col("prev_cell")))
    assert mismatches.count() == 0


def test_cast_and_fill_numeric(spark):
    df = spark.createDataFrame(
        [("2020", "12.7", "x", None), ("2021", "..", "y", float("nan"))],
        "Year string, Population string, name string, change double",
    )
    typed = cast_columns(df, {"Year": "int", "Population": "bigint"})
    assert [(r.Year, r.Population) for r in typed.collect()] == [(2020, 12), (2021, None)]
    filled = fill_numeric(typed.withColumn("name", F.lit(None).cast("string")))
    assert [(r.Population, r.change, r.name) for r in filled.collect()] == [(12, 0.0, None), (0, 0.0, None)]
