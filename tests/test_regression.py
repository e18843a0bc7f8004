"""Least-squares lines: per key, pooled, MLlib, RMSE and forecasts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabletrends.operators.regression import (
    assemble,
    coefficients,
    fit_by_key,
    fit_pooled,
    forecast,
    pooled_line,
    training_rmse,
)


@pytest.fixture()
def points(spark):
    rows = [
        ("A", 2020, 10), ("A", 2021, 20), ("A", 2022, 40),
        ("B", 2020, 10), ("B", 2021, 0), ("B", 2022, 30),
        ("C", 2020, 5), ("C", 2021, 0), ("C", 2022, 10),
    ]
    return spark.createDataFrame(rows, "key string, Year int, Population bigint")


def test_fit_by_key(spark, points):
    got = {r.key: (r.slope, r.intercept, r.points) for r in fit_by_key(points, "key").collect()}
    assert got["A"][0] == pytest.approx(15.0) and got["A"][1] == pytest.approx(-30291.6667, abs=1e-3)
    assert got["B"][0] == pytest.approx(10.0) and got["B"][1] == pytest.approx(-20196.6667, abs=1e-3)
    assert got["C"][0] == pytest.approx(2.5) and got["C"][1] == pytest.approx(-5047.5, abs=1e-3)
    assert {k: v[2] for k, v in got.items()} == {"A": 3, "B": 3, "C": 3}


def test_pooled_line_and_rmse(spark, points):
    line = pooled_line(points).first()
    assert line.slope == pytest.approx(9.1667, abs=1e-4)
    assert line.intercept == pytest.approx(-18511.9444, abs=1e-3)
    assert line.rmse == pytest.approx(10.4601, abs=1e-4)
    again = training_rmse(points, pooled_line(points)).first().rmse
    assert again == pytest.approx(line.rmse, rel=1e-9)


def test_degenerate_groups(spark):
    df = spark.createDataFrame(
        [("one", 2020, 5), ("same_x", 2020, 5), ("same_x", 2020, 7)],
        "key string, Year int, Population bigint",
    )
    got = {r.key: (r.slope, r.intercept) for r in fit_by_key(df, "key").collect()}
    assert got == {"one": (0.0, 5.0), "same_x": (0.0, 6.0)}


def test_mllib_matches_closed_form(spark, points):
    packed = assemble(points.where("key = 'A'"))
    for solver in ("auto", "l-bfgs"):
        line = coefficients(spark, fit_pooled(packed, solver=solver)).first()
        assert line.slope == pytest.approx(15.0, rel=1e-4)
        assert line.intercept == pytest.approx(-30291.6667, rel=1e-4)
        assert 0 <= line.iterations <= 10


def test_forecast_is_a_generator_per_line(spark, points):
    lines = fit_by_key(points, "key")
    out = forecast(lines, "key", 2024, 2026)
    rows = {(r.key, r.Year): r.predicted for r in out.collect()}
    assert len(rows) == 9
    assert rows[("A", 2025)] == pytest.approx(15.0 * 2025 - 30291.6667, abs=1e-3)
    assert out.where(F.col("predicted").isNull()).count() == 0
