"""Run every workload in order in one session, as one batch job.

The workloads are: text records (person lines with lengths, parsed persons
and descriptions), word count, the commune SQL query, typed person records,
and the yearly trends (year-over-year table, pooled line, lines per area).
Each one's result is written as Parquet under one run folder; the returned
table lists every workload with its output folder and row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrends.plans.communes import commune_view_query
from tabletrends.plans.persons import person_dataset_report, person_text_report
from tabletrends.plans.population import population_trends, population_year_over_year
from tabletrends.plans.text import word_count
from tabletrends.sources.folders import run_folder

# Workloads in the order they run: (name, job of (spark, data_dir)).
WORKLOADS = (
    ("text_records", person_text_report),
    ("word_count", word_count),
    ("commune_sql", commune_view_query),
    ("typed_records", person_dataset_report),
    ("year_over_year", population_year_over_year),
    ("yearly_trends", population_trends),
)


def run_all_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all workloads; one row per workload: ``step, workload, output, rows``."""
    base = run_folder(spark, "all_workloads")
    summaries = []
    for step, (name, job) in enumerate(WORKLOADS, start=1):
        output = f"{base}/{name}"
        job(spark, data_dir).write.mode("errorifexists").parquet(output)
        summaries.append(
            spark.read.parquet(output)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(step).alias("step"),
                F.lit(name).alias("workload"),
                F.lit(output).alias("output"),
                "rows",
            )
        )
    return reduce(DataFrame.unionByName, summaries)
