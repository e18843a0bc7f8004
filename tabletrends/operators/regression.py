"""Least-squares lines of a label on one feature.

Ordinary least squares with one feature has a closed form from five sums,
so every fit here is a Spark aggregate: partial sums per partition, merged
once.  A line per key is a single ``groupBy`` (one shuffle of per-partition
partial states, whatever the number of keys), replacing one MLlib job per key.
The pooled line is a global aggregate.  MLlib's ``LinearRegression`` is used
where its model object or its iterative solver is the point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrends.functions.columns import col


def assemble(df: DataFrame, cols: Sequence[str] = ("Year",), out: str = "features") -> DataFrame:
    """Add ``out``, an ML vector packing ``cols`` as doubles."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def features_as_array(df: DataFrame, features: str = "features") -> DataFrame:
    """Replace the vector column ``features`` by an ``array<double>``."""
    return df.withColumn(features, vector_to_array(col(features)))


def line_aggregates(x: Column, y: Column) -> list[Column]:
    """Aggregates ``slope`` and ``intercept`` of the OLS line; points with a null x or y are left out."""
    # With constant x (or one point) the OLS line is y = mean(y): slope 0.
    has_points = F.count(F.lit(1)) > 0
    return [
        F.when(has_points, F.coalesce(F.regr_slope(y, x), F.lit(0.0))).alias("slope"),
        F.when(has_points, F.coalesce(F.regr_intercept(y, x), F.avg(y).cast("double"))).alias(
            "intercept"
        ),
    ]


def fit_by_key(
    df: DataFrame, key: str | Sequence[str], x: str = "Year", y: str = "Population"
) -> DataFrame:
    """One OLS line per key: ``key..., slope, intercept, points``.

    Rows with a null x or y are left out of the fit.  A key whose points all
    share one x gets slope 0 and the mean of y as intercept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    xs, ys = col(x).cast("double"), col(y).cast("double")
    points = df.where(xs.isNotNull() & ys.isNotNull())
    return points.groupBy(*[col(k) for k in keys]).agg(
        *line_aggregates(xs, ys), F.count(F.lit(1)).alias("points")
    )


def pooled_line(df: DataFrame, x: str = "Year", y: str = "Population") -> DataFrame:
    """One OLS line over all rows: ``slope, intercept, rmse, points``.

    ``rmse`` is the training error sqrt(SSE / n), from the same single pass:
    SSE = Syy - slope * Sxy.
    """
    xs, ys = col(x).cast("double"), col(y).cast("double")
    points = df.where(xs.isNotNull() & ys.isNotNull())
    sse = F.greatest(
        F.regr_syy(ys, xs) - F.coalesce(F.regr_slope(ys, xs), F.lit(0.0)) * F.regr_sxy(ys, xs),
        F.lit(0.0),
    )
    return points.agg(
        *line_aggregates(xs, ys),
        F.sqrt(sse / F.count(F.lit(1))).alias("rmse"),
        F.count(F.lit(1)).alias("points"),
    )


def training_rmse(df: DataFrame, line: DataFrame, x: str = "Year", y: str = "Population") -> DataFrame:
    """RMSE of a given one-row line (``slope``, ``intercept``) over the rows of ``df``.

    The line's values enter as scalar subqueries, so nothing is collected and
    no join is needed.
    """
    slope = line.select("slope").scalar()
    intercept = line.select("intercept").scalar()
    residual = col(y).cast("double") - (slope * col(x).cast("double") + intercept)
    return df.agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))


def fit_pooled(
    df: DataFrame,
    features: str = "features",
    label: str = "Population",
    max_iter: int = 10,
    solver: str = "auto",
) -> LinearRegressionModel:
    """Fit MLlib's linear regression (OLS with intercept, no regularisation).

    ``solver='auto'`` solves the normal equations directly for few features;
    ``'l-bfgs'`` iterates at most ``max_iter`` times.  The statistics are
    gathered by a distributed aggregate; only the tiny solve runs on the driver.
    """
    estimator = LinearRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        solver=solver,
    )
    points = df.where(col(label).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # MLlib passes over its input more than once; the points are kept for the fit only.
        return estimator.fit(points)
    finally:
        points.unpersist()


def coefficients(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """The fitted line of a one-feature model as a one-row DataFrame ``slope, intercept, iterations``."""
    summary = model.summary
    return spark.createDataFrame(
        [(float(model.coefficients[0]), float(model.intercept), int(summary.totalIterations))],
        "slope double, intercept double, iterations int",
    )


def forecast(lines: DataFrame, key: str | Sequence[str], first: int, last: int) -> DataFrame:
    """``key..., Year, predicted`` for every year from ``first`` to ``last`` on each line.

    A generator over each line row, not a join: the output grows with the
    number of lines times the number of years.
    """
    keys = [key] if isinstance(key, str) else list(key)
    years = F.explode(F.sequence(F.lit(int(first)), F.lit(int(last)))).alias("Year")
    expanded = lines.select(*[col(k) for k in keys], "slope", "intercept", years)
    return expanded.select(
        *[col(k) for k in keys],
        F.col("Year").cast("int").alias("Year"),
        (F.col("slope") * F.col("Year").cast("double") + F.col("intercept")).alias("predicted"),
    )
