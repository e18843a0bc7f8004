"""Jobs over two releases of the yearly population table.

``population_wide`` is the old release and ``population_release`` the new
one; both have one text column per year and ``country_code`` as the area key
(rows sharing a code within one release are copies).

Both sides keep one row per code (a partially aggregated shuffle by code)
and are joined on it; Spark keeps the hash partitioning of that step, so the
join adds no second shuffle.  Cells are compared in wide form, column by
column, and only differing cells are emitted.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the input
tables registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrends.functions.columns import col
from tabletrends.functions.numbers import parse_long_truncating
from tabletrends.operators.history import add_release, read_history, start_history
from tabletrends.operators.reshape import matching_columns, year_of
from tabletrends.operators.series import YEAR_PATTERN, dedupe_series, series_cells
from tabletrends.operators.setops import (
    compare_tables,
    difference,
    symmetric_difference,
    union_all,
)
from tabletrends.operators.upsert import merge_into, read_keyed_table, write_keyed_table
from tabletrends.sources.folders import run_folder
from tabletrends.sources.tables import read_table

KEY = "country_code"
NAME = "country_name"


def _releases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "population_wide"),
        read_table(spark, data_dir, "population_release"),
    )


def compare_population_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``equal, reason``: whether the two releases are equal, else the first failed check."""
    old, new = _releases(spark, data_dir)
    return compare_tables(old, new, compare_nullable=False)


def release_rows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the old release that the new release does not contain (nulls equal nulls)."""
    old, new = _releases(spark, data_dir)
    return difference(old, new.select(*[col(c) for c in old.columns]))


def release_rows_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows found in only one release, with ``release`` = ``'old'`` or ``'new'``."""
    old, new = _releases(spark, data_dir)
    return symmetric_difference(
        old, new.select(*[col(c) for c in old.columns]), side="release", labels=("old", "new")
    )


def release_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of both releases, copies kept, with ``release`` = ``'old'`` or ``'new'``."""
    old, new = _releases(spark, data_dir)
    return union_all(
        old.withColumn("release", F.lit("old")),
        new.select(*[col(c) for c in old.columns]).withColumn("release", F.lit("new")),
    )


def _one_per_code(release: DataFrame, years: list[str]) -> DataFrame:
    # Rows sharing a code are copies; keeping one per code leaves both sides
    # hash-partitioned by code, so the join on code needs no further shuffle.
    return release.dropDuplicates([KEY]).select(col(KEY), col(NAME), *[col(c) for c in years])


def _paired(old: DataFrame, new: DataFrame, how: str) -> tuple[DataFrame, list[str]]:
    years = [c for c in matching_columns(old, YEAR_PATTERN) if c in set(new.columns)]
    left = _one_per_code(old, years).alias("o")
    right = _one_per_code(new, years).alias("n")
    joined = left.join(right, F.col(f"o.{KEY}") == F.col(f"n.{KEY}"), how)
    return joined, years


def _differs(name: str) -> Column:
    return ~F.col(f"o.`{name}`").eqNullSafe(F.col(f"n.`{name}`"))


def release_cell_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``country_code, Year, old_value, new_value`` for each year cell whose text changed.

    Only areas present in both releases; null equals only null.
    """
    joined, years = _paired(*_releases(spark, data_dir), "inner")
    changed = F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(year_of(c)).cast("int").alias("Year"),
                    F.col(f"o.`{c}`").alias("old_value"),
                    F.col(f"n.`{c}`").alias("new_value"),
                    _differs(c).alias("differs"),
                )
                for c in years
            ]
        ),
        lambda cell: cell["differs"],
    )
    cells = joined.select(F.col(f"o.{KEY}").alias(KEY), F.inline(changed))
    return cells.select(KEY, "Year", "old_value", "new_value")


def release_area_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``country_code, change, old_name, new_name`` for each area whose rows differ.

    ``change`` is ``added`` (new release only), ``removed`` (old only),
    ``renamed`` (name differs) or ``revised`` (some year cell differs).
    """
    joined, years = _paired(*_releases(spark, data_dir), "full_outer")
    in_old, in_new = F.col(f"o.{KEY}").isNotNull(), F.col(f"n.{KEY}").isNotNull()
    any_cell = F.lit(False)
    for c in years:
        any_cell = any_cell | _differs(c)
    change = (
        F.when(~in_old, F.lit("added"))
        .when(~in_new, F.lit("removed"))
        .when(_differs(NAME), F.lit("renamed"))
        .when(any_cell, F.lit("revised"))
    )
    out = joined.select(
        F.coalesce(F.col(f"o.{KEY}"), F.col(f"n.{KEY}")).alias(KEY),
        change.alias("change"),
        F.col(f"o.{NAME}").alias("old_name"),
        F.col(f"n.{NAME}").alias("new_name"),
    )
    return out.where(F.col("change").isNotNull())


def release_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``change, areas, cells``: per kind of change, its areas and their differing year cells.

    Kinds as in ``release_area_changes``; ``cells`` counts year cells that
    differ between the releases (text exact, null equal only to null) over
    the areas of that kind, 0 for areas present in one release only.  One
    join of the two releases, then one small aggregate.
    """
    joined, years = _paired(*_releases(spark, data_dir), "full_outer")
    in_old, in_new = F.col(f"o.{KEY}").isNotNull(), F.col(f"n.{KEY}").isNotNull()
    differing = sum((_differs(c).cast("int") for c in years), F.lit(0))
    change = (
        F.when(~in_old, F.lit("added"))
        .when(~in_new, F.lit("removed"))
        .when(_differs(NAME), F.lit("renamed"))
        .when(differing > 0, F.lit("revised"))
    )
    per_area = joined.select(
        change.alias("change"), F.when(in_old & in_new, differing).otherwise(0).alias("cells")
    )
    return (
        per_area.where(F.col("change").isNotNull())
        .groupBy("change")
        .agg(F.count(F.lit(1)).alias("areas"), F.sum("cells").cast("bigint").alias("cells"))
    )


def _typed_long(wide: DataFrame) -> DataFrame:
    cells = series_cells(dedupe_series(wide, KEY), [KEY, NAME], YEAR_PATTERN)
    return cells.select(KEY, NAME, "Year", parse_long_truncating("cell").alias("Population"))


def population_release_upsert(
    spark: SparkSession, data_dir: str, table: str | None = None, buckets: int = 16
) -> DataFrame:
    """Keep the typed long table keyed by ``(country_code, Year)`` and upsert the new release.

    The table is written to ``table`` (a new folder of this run when not
    given), the new release is merged into it, and the merged table
    is returned.  Merging the same release again changes nothing.
    """
    old, new = _releases(spark, data_dir)
    path = table or run_folder(spark, "population_release_upsert") + "/population_long"
    write_keyed_table(_typed_long(old), path, bucket_key=KEY, buckets=buckets)
    merge_into(spark, path, _typed_long(new), keys=[KEY, "Year"], bucket_key=KEY)
    return read_keyed_table(spark, path).select(KEY, NAME, "Year", "Population")


def population_release_history(
    spark: SparkSession,
    data_dir: str,
    releases: tuple[str, ...] = ("population_wide", "population_release"),
    history: str | None = None,
) -> DataFrame:
    """From which to which release each yearly value held: ``country_code, Year, Population,
    from_release, to_release``.

    ``releases`` names the tables in the order of publication.  They are added one by one
    to the history at ``history`` (a new folder of this run when not given), which
    ``operators.history.add_release`` can go on with when a further release is out.
    """
    path = history or run_folder(spark, "population_release_history")
    start_history(spark, path)
    for number, name in enumerate(releases, 1):
        add_release(path, _typed_long(read_table(spark, data_dir, name)), number, [KEY, "Year"], "Population")
    return read_history(spark, path, f"{KEY} string, Year int, Population bigint")


# ------------------------------------------------------- DuckDB statements

# Distinct rows of each release and their cells per year.
_RELEASE_STEPS = """
old AS (SELECT DISTINCT * FROM population_wide),
new AS (SELECT DISTINCT * FROM population_release),
old_cells AS (
    SELECT country_code, country_name, CAST(substr(year_column, 2) AS INTEGER) AS Year, cell
    FROM old UNPIVOT INCLUDE NULLS (cell FOR year_column IN (COLUMNS('^y[0-9]{4}$')))
),
new_cells AS (
    SELECT country_code, country_name, CAST(substr(year_column, 2) AS INTEGER) AS Year, cell
    FROM new UNPIVOT INCLUDE NULLS (cell FOR year_column IN (COLUMNS('^y[0-9]{4}$')))
)
"""

RELEASE_CELL_REVISIONS_SQL = (
    "WITH" + _RELEASE_STEPS + "SELECT o.country_code, o.Year, o.cell AS old_value, "
    "n.cell AS new_value FROM old_cells o JOIN new_cells n "
    "ON o.country_code = n.country_code AND o.Year = n.Year WHERE o.cell IS DISTINCT FROM n.cell"
)

RELEASE_AREA_CHANGES_SQL = (
    "WITH" + _RELEASE_STEPS + ", revised AS (SELECT DISTINCT o.country_code FROM old_cells o "
    "JOIN new_cells n ON o.country_code = n.country_code AND o.Year = n.Year "
    "WHERE o.cell IS DISTINCT FROM n.cell) "
    "SELECT coalesce(o.country_code, n.country_code) AS country_code, "
    "CASE WHEN o.country_code IS NULL THEN 'added' WHEN n.country_code IS NULL THEN 'removed' "
    "WHEN o.country_name IS DISTINCT FROM n.country_name THEN 'renamed' ELSE 'revised' END "
    "AS change, o.country_name AS old_name, n.country_name AS new_name "
    "FROM old o FULL OUTER JOIN new n ON o.country_code = n.country_code "
    "WHERE o.country_code IS NULL OR n.country_code IS NULL "
    "OR o.country_name IS DISTINCT FROM n.country_name "
    "OR o.country_code IN (SELECT country_code FROM revised)"
)

RELEASE_ROWS_REMOVED_SQL = "SELECT * FROM population_wide EXCEPT SELECT * FROM population_release"

RELEASE_ROWS_CHANGED_SQL = """
(SELECT *, 'old' AS release FROM (SELECT * FROM population_wide EXCEPT SELECT * FROM population_release))
UNION ALL
(SELECT *, 'new' AS release FROM (SELECT * FROM population_release EXCEPT SELECT * FROM population_wide))
"""

RELEASE_ROWS_SQL = """
SELECT *, 'old' AS release FROM population_wide
UNION ALL
SELECT *, 'new' AS release FROM population_release
"""

RELEASE_CHANGE_SUMMARY_SQL = (
    "WITH" + _RELEASE_STEPS + ", cell_diffs AS (SELECT o.country_code, count(*) AS cells "
    "FROM old_cells o JOIN new_cells n ON o.country_code = n.country_code AND o.Year = n.Year "
    "WHERE o.cell IS DISTINCT FROM n.cell GROUP BY o.country_code), "
    "areas AS (SELECT CASE WHEN o.country_code IS NULL THEN 'added' "
    "WHEN n.country_code IS NULL THEN 'removed' "
    "WHEN o.country_name IS DISTINCT FROM n.country_name THEN 'renamed' "
    "WHEN coalesce(d.cells, 0) > 0 THEN 'revised' END AS change, "
    "CASE WHEN o.country_code IS NOT NULL AND n.country_code IS NOT NULL "
    "THEN coalesce(d.cells, 0) ELSE 0 END AS cells "
    "FROM old o FULL OUTER JOIN new n ON o.country_code = n.country_code "
    "LEFT JOIN cell_diffs d ON d.country_code = o.country_code) "
    "SELECT change, count(*) AS areas, CAST(sum(cells) AS BIGINT) AS cells FROM areas "
    "WHERE change IS NOT NULL GROUP BY change"
)

COMPARE_POPULATION_RELEASES_SQL = """
WITH counts AS (
    SELECT (SELECT count(*) FROM population_wide) AS n_old,
           (SELECT count(*) FROM population_release) AS n_new
),
one_sided AS (
    SELECT count(*) AS n FROM (
        (SELECT * FROM population_wide EXCEPT SELECT * FROM population_release)
        UNION ALL
        (SELECT * FROM population_release EXCEPT SELECT * FROM population_wide))
)
SELECT reason IS NULL AS equal, reason FROM (
    SELECT CASE WHEN n_old <> n_new THEN 'row_count'
                WHEN (SELECT n FROM one_sided) > 0 THEN 'values' END AS reason
    FROM counts)
"""

POPULATION_RELEASE_UPSERT_SQL = (
    "WITH" + _RELEASE_STEPS + ", t AS (SELECT country_code, country_name, Year, "
    "TRY_CAST(trunc(TRY_CAST(cell AS DECIMAL(38,18))) AS BIGINT) AS Population FROM old_cells), "
    "u AS (SELECT country_code, country_name, Year, "
    "TRY_CAST(trunc(TRY_CAST(cell AS DECIMAL(38,18))) AS BIGINT) AS Population FROM new_cells) "
    "SELECT coalesce(u.country_code, t.country_code) AS country_code, "
    "CASE WHEN u.country_code IS NOT NULL THEN u.country_name ELSE t.country_name END "
    "AS country_name, coalesce(u.Year, t.Year) AS Year, "
    "CASE WHEN u.country_code IS NOT NULL THEN u.Population ELSE t.Population END AS Population "
    "FROM t FULL OUTER JOIN u ON t.country_code = u.country_code AND t.Year = u.Year"
)

_LONG = """
    SELECT country_code, CAST(substr(year_column, 2) AS INTEGER) AS Year,
           TRY_CAST(trunc(TRY_CAST(cell AS DECIMAL(38,18))) AS BIGINT) AS Population
    FROM (SELECT DISTINCT * FROM {}) UNPIVOT INCLUDE NULLS (cell FOR year_column IN (COLUMNS('^y[0-9]{{4}}$')))
"""

POPULATION_RELEASE_HISTORY_SQL = f"""
WITH a AS ({_LONG.format("population_wide")}), b AS ({_LONG.format("population_release")}),
same AS (SELECT a.* FROM a JOIN b USING (country_code, Year) WHERE a.Population IS NOT DISTINCT FROM b.Population)
SELECT *, 1 AS from_release, 2 AS to_release FROM same
UNION ALL SELECT *, 1, 1 FROM a ANTI JOIN same USING (country_code, Year)
UNION ALL SELECT *, 2, 2 FROM b ANTI JOIN same USING (country_code, Year)
"""
