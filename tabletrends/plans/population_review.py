"""Reviews of the yearly population table: largest areas, broken series, trend lines on unseen years.

Input: ``population_wide``, as in ``tabletrends.plans.population``.  A series has at
most one value per year column, so whatever is gathered per series stays small.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the input tables
registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabletrends.functions.columns import col
from tabletrends.functions.numbers import parse_long_truncating
from tabletrends.operators.regression import line_aggregates
from tabletrends.operators.reshape import matching_columns, year_of
from tabletrends.operators.series import YEAR_PATTERN, dedupe_series
from tabletrends.plans.population import cast_population_values
from tabletrends.sources.tables import read_table

KEY = "country_code"
NAME = "country_name"


def largest_areas_by_year(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most populous areas of every year: ``Year, rank, country_code, country_name,
    Population, share_percent, previous_rank``.

    Unknown populations (null, 0 or less) take no part.  ``share_percent`` is the
    share in the total of all known areas, ``previous_rank`` the rank among all of
    them a year before.  Equal populations rank by code.
    """
    known = cast_population_values(spark, data_dir).where("Population > 0")
    order = Window.partitionBy("Year").orderBy(F.col("Population").desc(), KEY)
    # The limit on the rank reaches the map side, so at most n rows per task and year are shuffled.
    top = known.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= n)
    totals = known.groupBy("Year").agg(F.sum(F.col("Population").cast("decimal(20,0)")).alias("total"))

    # The shown areas a year before (n rows a year), and how many areas were ahead of them.
    shown = top.select((F.col("Year") - 1).alias("Year"), KEY)
    before = F.broadcast(known.join(F.broadcast(shown), ["Year", KEY]).select("Year", KEY, "Population")).alias("b")
    ahead = (F.col("k.Population") > F.col("b.Population")) | (
        (F.col("k.Population") == F.col("b.Population")) & (F.col(f"k.{KEY}") <= F.col(f"b.{KEY}"))
    )
    ranks = (
        known.alias("k")
        .join(before, (F.col("k.Year") == F.col("b.Year")) & ahead)
        .groupBy((F.col("b.Year") + 1).alias("Year"), F.col(f"b.{KEY}").alias(KEY))
        .agg(F.count("*").alias("previous_rank"))
    )
    share = F.col("Population").cast("double") / F.col("total").cast("double") * 100.0
    return top.join(totals, "Year").join(ranks, ["Year", KEY], "left").select(
        "Year", "rank", KEY, NAME, "Population", share.alias("share_percent"), "previous_rank"
    )


def population_forecast_backtest(spark: SparkSession, data_dir: str, last_year: int = 2013) -> DataFrame:
    """How far each area's line, fitted up to ``last_year``, is off in the later years.

    ``country_code, years_tested, line_rmse, unchanged_rmse``: the errors of the line
    and of the latest known population taken as constant, over the later years with a
    population above 0.  Null without such years.
    """
    year, value = F.col("Year"), F.col("Population")
    past, known = year <= last_year, value > 0
    fitted = F.coalesce(value, F.lit(0)).cast("double")
    series = cast_population_values(spark, data_dir).groupBy(KEY).agg(
        *line_aggregates(F.when(past, year.cast("double")), F.when(past, fitted)),
        F.max_by(value, F.when(past & known, year)).alias("latest"),
        F.collect_list(F.when(~past & known, F.struct("Year", "Population"))).alias("later"),
    )

    def rmse(forecast) -> Column:
        squares = F.transform("later", lambda p: F.pow(p["Population"] - forecast(p["Year"]), 2.0))
        total = F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)
        return F.when(F.size("later") > 0, F.round(F.sqrt(total / F.size("later")), 2))

    return series.select(
        KEY,
        F.size("later").cast("bigint").alias("years_tested"),
        rmse(lambda y: F.col("slope") * y + F.col("intercept")).alias("line_rmse"),
        rmse(lambda y: F.col("latest").cast("double")).alias("unchanged_rmse"),
    )


def _apart(a: Column, b: Column, limit: Decimal) -> Column:
    """Whether two (Year, Population) values differ by more than ``limit`` percent a year; exact."""
    x, y = (p["Population"].cast("decimal(20,0)") for p in (a, b))
    allowed = F.lit(limit) * F.abs(a["Year"] - b["Year"]) * F.greatest(F.abs(x), F.abs(y))
    return F.coalesce(F.abs(x - y) * 100 > allowed, F.lit(False))


def stands_alone(limit: float):
    """Whether a value is far from both of its neighbours, while these agree with each other."""
    percent = Decimal(str(limit))

    def spike(before: Column, value: Column, after: Column) -> Column:
        agree = before.isNotNull() & after.isNotNull() & ~_apart(before, after, percent)
        return agree & _apart(before, value, percent) & _apart(value, after, percent)

    return spike


def population_jumps(spark: SparkSession, data_dir: str, limit: float = 10) -> DataFrame:
    """Values that break with their series: ``country_code, Year, kind, Population, previous_population``.

    A ``spike`` is more than ``limit`` percent a year away from both of its neighbours,
    which agree with each other.  With spikes left out, a ``shift`` is that far from the
    value before it.  Nulls are skipped.
    """
    wide, percent = dedupe_series(read_table(spark, data_dir, "population_wide"), KEY), Decimal(str(limit))
    years = sorted(matching_columns(wide, YEAR_PATTERN), key=year_of)
    cells = F.array(*[
        F.struct(F.lit(year_of(c)).cast("int").alias("Year"), parse_long_truncating(c).alias("Population"))
        for c in years
    ])
    series = wide.select(col(KEY), F.filter(cells, lambda p: p["Population"].isNotNull()).alias("known"))

    def judged(values: str, kind: str, breaks) -> Column:
        """Each value of an array with the one before it, and ``kind`` if it breaks the series."""
        at = lambda i: F.get(F.col(values), i)
        return F.transform(values, lambda p, i: F.struct(
            p["Year"].alias("Year"),
            F.when(breaks(at(i - 1), p, at(i + 1)), kind).alias("kind"),
            p["Population"].alias("Population"),
            at(i - 1)["Population"].alias("previous_population"),
        ))

    series = series.select(KEY, judged("known", "spike", stands_alone(limit)).alias("first"))
    series = series.withColumn("calm", F.filter("first", lambda p: p["kind"].isNull()))
    shifts = judged("calm", "shift", lambda before, value, after: _apart(before, value, percent))
    found = F.filter(F.concat("first", shifts), lambda p: p["kind"].isNotNull())
    return series.select(KEY, F.inline(found))


# ------------------------------------------------------- DuckDB statements

_LONG = """
WITH long AS (
    SELECT country_code, country_name, CAST(substr(year_column, 2) AS INTEGER) AS Year,
           TRY_CAST(trunc(TRY_CAST(cell AS DECIMAL(38,18))) AS BIGINT) AS Population
    FROM (SELECT DISTINCT * FROM population_wide)
         UNPIVOT INCLUDE NULLS (cell FOR year_column IN (COLUMNS('^y[0-9]{4}$')))
)"""

LARGEST_AREAS_BY_YEAR_SQL = _LONG + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Year ORDER BY Population DESC, country_code) AS rank,
           sum(Population) OVER (PARTITION BY Year) AS total
    FROM long WHERE Population > 0
)
SELECT r.Year, r.rank, r.country_code, r.country_name, r.Population,
       CAST(r.Population AS DOUBLE) / CAST(r.total AS DOUBLE) * 100 AS share_percent, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.country_code = r.country_code AND p.Year = r.Year - 1
WHERE r.rank <= 10
"""

POPULATION_FORECAST_BACKTEST_SQL = _LONG + """,
lines AS (
    SELECT country_code, regr_slope(coalesce(Population, 0), Year) AS slope,
           regr_intercept(coalesce(Population, 0), Year) AS intercept,
           arg_max(Population, Year) FILTER (Population > 0) AS latest
    FROM long WHERE Year <= 2013 GROUP BY country_code
)
SELECT l.country_code, count(t.Year) AS years_tested,
       round(sqrt(avg((t.Population - (slope * t.Year + intercept)) ** 2)), 2) AS line_rmse,
       round(sqrt(avg((CAST(t.Population AS DOUBLE) - latest) ** 2)), 2) AS unchanged_rmse
FROM lines l LEFT JOIN long t ON t.country_code = l.country_code AND t.Year > 2013 AND t.Population > 0
GROUP BY l.country_code
"""

_APART = (
    "abs({0}::HUGEINT - {2}::HUGEINT) * 100 > 10 * abs({1} - {3}) * greatest(abs({0}::HUGEINT), abs({2}::HUGEINT))"
)
_LEAVES = _APART.format("Population", "Year", "before", "year_before")
_RETURNS = _APART.format("Population", "Year", "after", "year_after")
_MOVED = _APART.format("before", "year_before", "after", "year_after")

# Values with their neighbours, and whether they are spikes; {} says which values take part.
_JUDGED = f""",
near AS (
    SELECT country_code, Year, Population, lag(Population) OVER s AS before, lag(Year) OVER s AS year_before,
           lead(Population) OVER s AS after, lead(Year) OVER s AS year_after
    FROM long WHERE {{}} WINDOW s AS (PARTITION BY country_code ORDER BY Year)
),
judged AS (
    SELECT *, coalesce({_LEAVES} AND {_RETURNS} AND NOT {_MOVED}, false) AS spike
    FROM near
)"""

POPULATION_JUMPS_SQL = _LONG + _JUDGED.format("Population IS NOT NULL") + f""",
calm AS (
    SELECT country_code, Year, Population, lag(Population) OVER s AS before, lag(Year) OVER s AS year_before
    FROM judged WHERE NOT spike WINDOW s AS (PARTITION BY country_code ORDER BY Year)
)
SELECT country_code, Year, 'spike' AS kind, Population, before AS previous_population FROM judged WHERE spike
UNION ALL
SELECT country_code, Year, 'shift', Population, before FROM calm WHERE {_LEAVES}
"""
