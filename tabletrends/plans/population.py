"""Yearly population jobs: long form, year-over-year change and fitted trends.

Input: ``population_wide``, one text column per year (``y1960`` ...
``y2023``) and one row per area, keyed by ``country_code`` (rows sharing a
code are copies, so each code is one series).

Plan shape: exact duplicate rows are removed (one hash-aggregate shuffle,
copies collapsed on the map side), the previous year's cell is read from the
neighbouring column of the same wide row, and one generator turns each wide
row into its year rows.  Everything after the deduplication is narrow.
Per-area lines are one ``groupBy`` of sums (partial sums per partition, so
only one small row per area and partition is shuffled); the pooled line is
one global aggregate; the top-n areas are picked by code before any
unpivoting, pushed into the scan as a filter, and only their rows are expanded.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the input
tables registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrends.functions.formatting import trend_equation
from tabletrends.functions.numbers import parse_long_truncating
from tabletrends.operators.aggregate import first_keys
from tabletrends.operators.regression import (
    assemble,
    coefficients,
    features_as_array,
    fit_by_key,
    fit_pooled,
    forecast,
    pooled_line,
)
from tabletrends.operators.records import drop_null_keys
from tabletrends.operators.reshape import prefix_columns, select_matching, unpivot_years
from tabletrends.operators.series import (
    YEAR_PATTERN,
    cast_columns,
    change,
    dedupe_series,
    fill_numeric,
    percent_change,
    series_cells,
    with_previous,
    year_over_year,
)
from tabletrends.operators.sketches import approx_quantiles
from tabletrends.sources.tables import read_table

KEY = "country_code"
NAME = "country_name"


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "population_wide")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """``country_code, country_name, Year, cell, prev_cell`` per series and year."""
    return series_cells(dedupe_series(_wide(spark, data_dir), KEY), [KEY, NAME], YEAR_PATTERN)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression points: the year-over-year rows, null populations as 0."""
    return year_over_year(_wide(spark, data_dir), KEY, (NAME,))


# ---------------------------------------------------------------- long form


def unpivot_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide to long, no deduplication: ``country_name, Year (text), Population (text)``.

    One row per input row and year column: copies and null cells are kept.
    """
    return unpivot_years(_wide(spark, data_dir), key=NAME, pattern=YEAR_PATTERN)


def cast_population_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed long table ``country_code, country_name, Year int, Population bigint``.

    Cells are read as numbers with decimals truncated; unparsable text gives null.
    """
    cells = _cells(spark, data_dir).select(KEY, NAME, "Year", F.col("cell").alias("Population"))
    return cast_columns(cells, {"Population": "bigint"})


def previous_year_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """``country_code, Year, Population (text), population_previous_year (text)``."""
    return _cells(spark, data_dir).select(
        KEY,
        "Year",
        F.col("cell").alias("Population"),
        F.col("prev_cell").alias("population_previous_year"),
    )


def lagged_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``previous_year_population``, from the long table with a ``lag`` window.

    The window shuffles the long rows by code and sorts each series by year;
    every series has all year columns, so the previous row is the previous
    year.  This is the general form for long tables; the wide-form job needs
    no window.
    """
    cells = _cells(spark, data_dir).select(KEY, "Year", F.col("cell").alias("Population"))
    return with_previous(cells, KEY, "Year", "Population", "population_previous_year")


def year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the year columns of the wide table (names matching ``y`` and four digits), every row."""
    return select_matching(_wide(spark, data_dir), YEAR_PATTERN)


def prefixed_year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table with ``population_`` before its year columns, to join it beside other yearly tables."""
    return prefix_columns(_wide(spark, data_dir), YEAR_PATTERN, "population_")


def named_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the wide table whose area name is not null."""
    return drop_null_keys(_wide(spark, data_dir), NAME)


def population_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """``country_code, Year, population_change``: current minus previous cell, no zero fill."""
    return _cells(spark, data_dir).select(
        KEY, "Year", change("cell", "prev_cell").alias("population_change")
    )


def population_change_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """``country_code, Year, change_percent``: change over the **current** cell, times 100."""
    return _cells(spark, data_dir).select(
        KEY, "Year", percent_change("cell", "prev_cell", "current").alias("change_percent")
    )


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed long table plus ``change``, with null and NaN as 0 in the numeric columns."""
    cells = _cells(spark, data_dir)
    typed = cells.select(
        KEY, NAME, "Year", parse_long_truncating("cell").alias("Population"), change("cell", "prev_cell").alias("change")
    )
    return fill_numeric(typed)


def population_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year-over-year table: population, previous text, change and percent per series and year."""
    return _points(spark, data_dir)


def first_area_names(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` smallest distinct non-null area names (byte order)."""
    return first_keys(_wide(spark, data_dir), NAME, n)


def approx_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the typed population per year (nulls left out)."""
    values = cast_population_values(spark, data_dir)
    return approx_quantiles(values, "Population", "Year")


# ----------------------------------------------------------------- trends


def year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``country_code, Year, features, Population`` with ``features`` = [Year] for model fitting."""
    points = _points(spark, data_dir).select(KEY, "Year", "Population")
    packed = assemble(points, ["Year"], "features")
    return features_as_array(packed.select(KEY, "Year", "features", "Population"))


def pooled_population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One OLS line over all series: ``slope, intercept``."""
    return pooled_line(_points(spark, data_dir)).select("slope", "intercept")


def pooled_trend_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE of the pooled line, from the same single pass."""
    return pooled_line(_points(spark, data_dir)).select("rmse")


def area_population_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """One OLS line per series: ``country_code, slope, intercept, points``."""
    return fit_by_key(_points(spark, data_dir), KEY)


def trend_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``country_code, equation`` for every series' line."""
    lines = fit_by_key(_points(spark, data_dir), KEY)
    return lines.select(KEY, trend_equation(KEY, "slope", "intercept").alias("equation"))


def population_trend_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Lines of the ``n`` smallest country codes: ``country_code, country_name, slope, intercept, equation``."""
    wide = _wide(spark, data_dir)
    # At most n codes reach the driver; as an IN filter they reach the Parquet
    # scan, which skips row groups whose code range holds none of them.
    codes = [r[0] for r in first_keys(wide, KEY, n).collect()]
    subset = wide.where(F.col(KEY).isin(codes))
    lines = fit_by_key(year_over_year(subset, KEY, (NAME,)), [KEY, NAME])
    return lines.select(
        KEY,
        NAME,
        "slope",
        "intercept",
        trend_equation(KEY, "slope", "intercept").alias("equation"),
    )


def population_trends(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The whole trends job: the pooled line with its RMSE, then lines of the first ``n`` areas.

    ``scope`` is ``'pooled'`` or ``'area'``.  Both parts aggregate the same
    year-over-year rows, so the wide table is read and deduplicated once and
    the exchange is shared; the area lines are fitted for every area (partial
    sums, one small row per area and partition) and the ``n`` smallest codes
    kept with a bounded top-n.
    """
    points = _points(spark, data_dir)
    pooled = pooled_line(points).select(
        F.lit("pooled").alias("scope"),
        F.lit(None).cast("string").alias(KEY),
        F.lit(None).cast("string").alias(NAME),
        "slope",
        "intercept",
        "rmse",
        F.lit(None).cast("string").alias("equation"),
    )
    lines = fit_by_key(points, [KEY, NAME]).orderBy(KEY).limit(n)
    areas = lines.select(
        F.lit("area").alias("scope"),
        KEY,
        NAME,
        "slope",
        "intercept",
        F.lit(None).cast("double").alias("rmse"),
        trend_equation(KEY, "slope", "intercept").alias("equation"),
    )
    return pooled.unionByName(areas)


def pooled_trend_iterative(
    spark: SparkSession, data_dir: str, max_iter: int = 10, solver: str = "auto"
) -> DataFrame:
    """The pooled line from MLlib's linear regression capped at ``max_iter`` iterations.

    ``slope, intercept, iterations``.  With the default solver MLlib solves a
    one-feature least-squares problem directly and reports 0 iterations;
    ``solver='l-bfgs'`` iterates (within 1e-4 of the exact line in a few passes).
    """
    points = assemble(_points(spark, data_dir).select("Year", "Population"), ["Year"])
    model = fit_pooled(points, "features", "Population", max_iter=max_iter, solver=solver)
    return coefficients(spark, model)


def population_forecast(
    spark: SparkSession, data_dir: str, first: int = 2024, last: int = 2030
) -> DataFrame:
    """``country_code, Year, predicted`` for every series and year in ``[first, last]``."""
    lines = fit_by_key(_points(spark, data_dir), KEY)
    return forecast(lines, KEY, first, last)


# ------------------------------------------------------- DuckDB statements

# Shared steps: distinct series, their cells per year, and each cell's predecessor.
_SERIES_STEPS = """
series AS (SELECT DISTINCT * FROM population_wide),
cells AS (
    SELECT country_code, country_name, CAST(substr(year_column, 2) AS INTEGER) AS Year, cell
    FROM series UNPIVOT INCLUDE NULLS (cell FOR year_column IN (COLUMNS('^y[0-9]{4}$')))
),
pairs AS (
    SELECT c.country_code, c.country_name, c.Year, c.cell, p.cell AS prev_cell,
           TRY_CAST(trunc(TRY_CAST(c.cell AS DECIMAL(38,18))) AS BIGINT) AS value,
           TRY_CAST(c.cell AS DOUBLE) AS cur_d,
           TRY_CAST(c.cell AS DOUBLE) - TRY_CAST(p.cell AS DOUBLE) AS diff
    FROM cells c
    LEFT JOIN cells p ON p.country_code = c.country_code AND p.Year = c.Year - 1
),
yoy AS (
    SELECT country_code, country_name, Year,
           coalesce(value, 0) AS Population,
           prev_cell AS population_previous_year,
           CASE WHEN diff IS NULL OR isnan(diff) THEN 0.0 ELSE diff END AS population_change,
           CASE WHEN cur_d IS NULL OR cur_d = 0 OR diff IS NULL THEN 0.0
                WHEN isnan(diff / cur_d * 100) THEN 0.0
                ELSE diff / cur_d * 100 END AS change_percent
    FROM pairs
)
"""

UNPIVOT_POPULATION_SQL = """
SELECT country_name, substr(year_column, 2) AS Year, cell AS Population
FROM (SELECT * EXCLUDE (country_code) FROM population_wide)
     UNPIVOT INCLUDE NULLS (cell FOR year_column IN (COLUMNS('^y[0-9]{4}$')))
"""

CAST_POPULATION_VALUES_SQL = (
    "WITH" + _SERIES_STEPS + "SELECT country_code, country_name, Year, value AS Population FROM pairs"
)

PREVIOUS_YEAR_POPULATION_SQL = (
    "WITH" + _SERIES_STEPS + "SELECT country_code, Year, cell AS Population, "
    "prev_cell AS population_previous_year FROM pairs"
)

POPULATION_CHANGE_SQL = (
    "WITH" + _SERIES_STEPS + "SELECT country_code, Year, diff AS population_change FROM pairs"
)

POPULATION_CHANGE_PERCENT_SQL = (
    "WITH" + _SERIES_STEPS + "SELECT country_code, Year, "
    "CASE WHEN cur_d = 0 THEN NULL ELSE diff / cur_d * 100 END AS change_percent FROM pairs"
)

FILL_NUMERIC_NULLS_SQL = (
    "WITH" + _SERIES_STEPS + "SELECT country_code, country_name, Year, "
    "coalesce(value, 0) AS Population, "
    "CASE WHEN diff IS NULL OR isnan(diff) THEN 0.0 ELSE diff END AS change FROM pairs"
)

POPULATION_YEAR_OVER_YEAR_SQL = "WITH" + _SERIES_STEPS + "SELECT * FROM yoy"

LAGGED_POPULATION_SQL = PREVIOUS_YEAR_POPULATION_SQL

YEAR_COLUMNS_SQL = "SELECT COLUMNS('^y[0-9]{4}$') FROM population_wide"

NAMED_AREAS_SQL = "SELECT * FROM population_wide WHERE country_name IS NOT NULL"

FIRST_AREA_NAMES_SQL = """
SELECT DISTINCT country_name FROM population_wide
WHERE country_name IS NOT NULL ORDER BY country_name LIMIT 10
"""

YEAR_FEATURES_SQL = (
    "WITH" + _SERIES_STEPS + "SELECT country_code, Year, [CAST(Year AS DOUBLE)] AS features, "
    "Population FROM yoy"
)

POOLED_POPULATION_TREND_SQL = (
    "WITH" + _SERIES_STEPS + "SELECT regr_slope(Population, Year) AS slope, "
    "regr_intercept(Population, Year) AS intercept FROM yoy"
)

POOLED_TREND_RMSE_SQL = (
    "WITH" + _SERIES_STEPS + "SELECT sqrt(greatest(regr_syy(Population, Year) - "
    "regr_slope(Population, Year) * regr_sxy(Population, Year), 0) / count(*)) AS rmse FROM yoy"
)

AREA_POPULATION_TRENDS_SQL = (
    "WITH" + _SERIES_STEPS + "SELECT country_code, "
    "coalesce(regr_slope(Population, Year), 0.0) AS slope, "
    "coalesce(regr_intercept(Population, Year), avg(Population)) AS intercept, "
    "count(*) AS points FROM yoy GROUP BY country_code"
)

TREND_EQUATIONS_SQL = (
    "WITH" + _SERIES_STEPS + "SELECT country_code, printf('%s: y = %.4fx + %.4f', country_code, "
    "regr_slope(Population, Year), regr_intercept(Population, Year)) AS equation "
    "FROM yoy GROUP BY country_code"
)

POPULATION_TREND_REPORT_SQL = (
    "WITH" + _SERIES_STEPS + ", chosen AS (SELECT DISTINCT country_code FROM population_wide "
    "ORDER BY country_code LIMIT 10), "
    "lines AS (SELECT country_code, country_name, regr_slope(Population, Year) AS slope, "
    "regr_intercept(Population, Year) AS intercept FROM yoy "
    "WHERE country_code IN (SELECT country_code FROM chosen) GROUP BY country_code, country_name) "
    "SELECT country_code, country_name, slope, intercept, "
    "printf('%s: y = %.4fx + %.4f', country_code, slope, intercept) AS equation FROM lines"
)

POPULATION_TRENDS_SQL = (
    "WITH" + _SERIES_STEPS + ", chosen AS (SELECT DISTINCT country_code FROM population_wide "
    "ORDER BY country_code LIMIT 10), "
    "lines AS (SELECT country_code, country_name, regr_slope(Population, Year) AS slope, "
    "regr_intercept(Population, Year) AS intercept FROM yoy "
    "WHERE country_code IN (SELECT country_code FROM chosen) GROUP BY country_code, country_name) "
    "SELECT 'pooled' AS scope, NULL::VARCHAR AS country_code, NULL::VARCHAR AS country_name, "
    "regr_slope(Population, Year) AS slope, regr_intercept(Population, Year) AS intercept, "
    "sqrt(greatest(regr_syy(Population, Year) - regr_slope(Population, Year) * "
    "regr_sxy(Population, Year), 0) / count(*)) AS rmse, NULL::VARCHAR AS equation FROM yoy "
    "UNION ALL "
    "SELECT 'area', country_code, country_name, slope, intercept, NULL::DOUBLE, "
    "printf('%s: y = %.4fx + %.4f', country_code, slope, intercept) FROM lines"
)

POPULATION_FORECAST_SQL = (
    "WITH" + _SERIES_STEPS + ", lines AS (SELECT country_code, "
    "regr_slope(Population, Year) AS slope, regr_intercept(Population, Year) AS intercept "
    "FROM yoy GROUP BY country_code) "
    "SELECT country_code, CAST(y.Year AS INTEGER) AS Year, slope * y.Year + intercept AS predicted "
    "FROM lines, range(2024, 2031) AS y(Year)"
)
