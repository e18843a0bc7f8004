"""Yearly population series fit for trend lines, and the trends they show.

A series has at most one value per year column, so whatever is gathered per series
stays small.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the input tables
registered as views under their names; the tests compare both.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabletrends.plans.population import cast_population_values
from tabletrends.plans.population_review import _JUDGED, _LONG, KEY, NAME, stands_alone


def population_series_repair(spark: SparkSession, data_dir: str, limit: float = 10) -> DataFrame:
    """Every area and year: ``country_code, country_name, Year, original_population, Population, status``.

    Values that are null, 0 or less are ``unknown``, single values that break with the
    series by ``limit`` percent a year are dropped, and all others are ``kept``.  A year
    between two kept ones is ``filled`` from the straight line between them.
    """
    series = Window.partitionBy(KEY).orderBy("Year")
    start, end = Window.unboundedPreceding, Window.unboundedFollowing
    latest = lambda c, until: F.last(c, ignorenulls=True).over(series.rowsBetween(start, until))
    coming = lambda c, since: F.first(c, ignorenulls=True).over(series.rowsBetween(since, end))

    cells = cast_population_values(spark, data_dir).withColumn(
        "known", F.when(F.col("Population") > 0, F.struct("Year", "Population"))
    )
    near = cells.withColumns({"before": latest("known", -1), "after": coming("known", 1)})
    spike = stands_alone(limit)(F.col("before"), F.col("known"), F.col("after"))
    kept = near.withColumn("kept", F.when(~spike, F.col("known"))).drop("before", "after", "known")
    around = kept.withColumns({"a": latest("kept", 0), "b": coming("kept", 0)})

    whole = lambda side: F.col(f"{side}.Population").cast("decimal(20,0)")
    years = F.col("b.Year") - F.col("a.Year")
    weighted = whole("a") * (F.col("b.Year") - F.col("Year")) + whole("b") * (F.col("Year") - F.col("a.Year"))
    between = F.floor((weighted * 2 + years) / (years * 2)).cast("bigint")  # halves up
    return around.select(
        KEY, NAME, "Year", F.col("Population").alias("original_population"),
        F.when(years == 0, F.col("a.Population")).when(years > 0, between).alias("Population"),
        F.when(years == 0, "kept").when(years > 0, "filled").otherwise("unknown").alias("status"),
    )


def _gathered(long: DataFrame, known: Column) -> DataFrame:
    """``country_code, known``: per series its (Year, Population) pairs where ``known`` holds, in order."""
    pairs = F.collect_list(F.when(known, F.struct("Year", "Population")))
    return long.groupBy(KEY).agg(F.sort_array(pairs).alias("known"))


def middle_line(years: np.ndarray, values: np.ndarray) -> tuple[float | None, float | None]:
    """Median slope between every two points, and the median of what it leaves."""
    if not len(years):
        return None, None
    a, b = np.triu_indices(len(years), 1)
    slope = float(np.median((values[b] - values[a]) / (years[b] - years[a]))) if len(a) else 0.0
    return slope, float(np.median(values - slope * years))


def robust_area_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """A line per area that a few wrong years cannot bend: ``country_code, slope, intercept, points``.

    The slope is the median of the slopes between every two of the area's known years, the
    intercept the median of what the slope leaves.  Populations of 0 or less are unknown.
    One known year gives a level line, none gives nulls.
    """
    @F.pandas_udf("slope double, intercept double")
    def line(years: pd.Series, values: pd.Series) -> pd.DataFrame:
        found = [middle_line(np.asarray(x), np.asarray(y)) for x, y in zip(years, values, strict=True)]
        return pd.DataFrame(found, columns=["slope", "intercept"], dtype=float)

    series = _gathered(cast_population_values(spark, data_dir), F.col("Population") > 0)
    fitted = series.select(KEY, line("known.Year", "known.Population").alias("line"), F.size("known").alias("points"))
    known = F.col("points") > 0
    return fitted.select(
        KEY, *(F.when(known, F.col(f"line.{c}")).alias(c) for c in ("slope", "intercept")), F.col("points").cast("bigint")
    )


def steady_periods(years: np.ndarray, values: np.ndarray, penalty: float, least: int) -> list[tuple[int, int, float]]:
    """Cuts a series into periods with a line each: (first point, point after the last, slope).

    The sum of squared residuals and ``penalty`` for every period after the first is the
    smallest possible, found period by period over all places of the last cut.
    """
    n = len(years)
    x, y = years - years.mean(), values - values.mean()
    sums = np.zeros((6, n + 1))
    sums[:, 1:] = np.cumsum([np.ones(n), x, y, x * x, x * y, y * y], axis=1)

    def lines(first, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Squared residuals and slopes of the lines over the points from each ``first`` to ``end``."""
        count, sx, sy, sxx, sxy, syy = sums[:, end, None] - sums[:, first]
        sxx, sxy, syy = sxx - sx * sx / count, sxy - sx * sy / count, syy - sy * sy / count
        slope = np.where(count > 1, sxy / np.maximum(sxx, 1e-9), 0.0)
        return np.maximum(syy - slope * sxy, 0), slope

    least = least if n >= 2 * least else n
    best, came = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -penalty
    for end in range(least, n + 1):
        first = np.arange(end - least + 1)
        total = best[first] + lines(first, end)[0] + penalty
        came[end] = total.argmin()
        best[end] = total[came[end]]
    periods, end = [], n
    while end:
        first = int(came[end])
        periods.append((first, end, float(lines(np.array([first]), end)[1][0])))
        end = first
    return periods[::-1]


def area_trend_segments(
    spark: SparkSession, data_dir: str, penalty: float = 0.02, min_points: int = 5
) -> DataFrame:
    """Periods of steady growth per area: ``country_code, first_year, last_year, points, growth_percent``.

    The logarithms of an area's kept populations are cut into periods with a
    least-squares line each.  A further period costs ``penalty`` and holds ``min_points``
    years at least.  An area without a kept value has no row.
    """
    @F.pandas_udf("array<struct<first_year: int, last_year: int, points: long, growth_percent: double>>")
    def periods(years: pd.Series, values: pd.Series) -> pd.Series:
        def found(x: np.ndarray, y: np.ndarray) -> list[dict]:
            cut = steady_periods(x.astype(float), np.log(y.astype(float)), penalty, min_points) if len(x) else []
            return [
                {"first_year": int(x[a]), "last_year": int(x[b - 1]), "points": b - a,
                 "growth_percent": round(100 * float(np.expm1(slope)), 6)}
                for a, b, slope in cut
            ]

        return pd.Series([found(np.asarray(x), np.asarray(y)) for x, y in zip(years, values, strict=True)], dtype=object)

    series = _gathered(population_series_repair(spark, data_dir), F.col("status") == "kept")
    return series.select(KEY, F.inline(periods("known.Year", "known.Population")))


# ------------------------------------------------------- DuckDB statements

POPULATION_SERIES_REPAIR_SQL = _LONG + _JUDGED.format("Population > 0") + """,
around AS (
    SELECT l.*, last_value(k.Year IGNORE NULLS) OVER back AS year_a, last_value(k.Population IGNORE NULLS) OVER back AS a,
           first_value(k.Year IGNORE NULLS) OVER ahead AS year_b, first_value(k.Population IGNORE NULLS) OVER ahead AS b
    FROM long l LEFT JOIN (SELECT * FROM judged WHERE NOT spike) k USING (country_code, Year)
    WINDOW back AS (PARTITION BY l.country_code ORDER BY l.Year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           ahead AS (PARTITION BY l.country_code ORDER BY l.Year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT country_code, country_name, Year, Population AS original_population,
       CASE WHEN year_a = year_b THEN a WHEN year_a < year_b THEN CAST(
           (2 * (a::HUGEINT * (year_b - Year) + b::HUGEINT * (Year - year_a)) + year_b - year_a)
           // (2 * (year_b - year_a)) AS BIGINT) END AS Population,
       CASE WHEN year_a = year_b THEN 'kept' WHEN year_a < year_b THEN 'filled' ELSE 'unknown' END AS status
FROM around
"""

ROBUST_AREA_TRENDS_SQL = _LONG + """,
known AS (SELECT * FROM long WHERE Population > 0),
slopes AS (
    SELECT a.country_code, median((b.Population - a.Population) / (b.Year - a.Year)) AS slope
    FROM known a JOIN known b ON a.country_code = b.country_code AND a.Year < b.Year GROUP BY a.country_code
),
lines AS (
    SELECT country_code, coalesce(slope, 0) AS slope, median(Population - coalesce(slope, 0) * Year) AS intercept,
           count(*) AS points
    FROM known LEFT JOIN slopes USING (country_code) GROUP BY ALL
)
SELECT country_code, slope, intercept, coalesce(points, 0) AS points
FROM (SELECT DISTINCT country_code FROM long) LEFT JOIN lines USING (country_code)
"""
