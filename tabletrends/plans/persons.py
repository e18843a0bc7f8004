"""Person jobs: raw ``name,age,country`` lines and typed person records.

``person_lines`` holds unparsed text lines (``line_id``, ``value``);
``people`` holds typed records (``person_id``, ``NAME``, ``AGE``, ``COUNTRY``)
where rows sharing a ``person_id`` are exact copies.  Record jobs keep every
row, copies included.

Parsing is column expressions only (split, regex, ``try_cast``); the job
that reports lines also sets the malformed ones aside, with their reason,
as a table in the run folder.  The adult flag exists twice, as a column
expression and as the registered Arrow function ``isAdultUDF``.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the input
tables registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabletrends.functions.formatting import describe_person
from tabletrends.functions.text import utf16_length
from tabletrends.operators.aggregate import count_by
from tabletrends.operators.records import (
    IS_ADULT_UDF,
    bad_records,
    flag_above,
    good_records,
    parse_records,
    register_is_adult,
    shift,
    with_udf,
)
from tabletrends.sources.folders import run_folder
from tabletrends.sources.tables import read_table
from tabletrends.sources.typed import PERSON_SCHEMA, typed_table

ADULT_ABOVE = 18


def _person_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_lines")


# A person record keyed by its id: ``person_id`` then the record fields.
PEOPLE_SCHEMA = StructType([StructField("person_id", LongType(), True), *PERSON_SCHEMA.fields])


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People bound to the record schema, ``person_id`` first."""
    return typed_table(spark, read_table(spark, data_dir, "people"), PEOPLE_SCHEMA)


# ------------------------------------------------------------- raw lines


def parse_person_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, NAME, AGE, COUNTRY`` for every well-formed line."""
    return good_records(parse_records(_person_lines(spark, data_dir)))


def person_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, value, reason`` for every malformed line (``too_few_fields`` or ``bad_age``)."""
    return bad_records(parse_records(_person_lines(spark, data_dir)))


def person_text_report(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Each line's UTF-16 length and its parsed person with a description.

    Malformed lines are written, with ``line_id`` and reason, as Parquet to
    ``quarantine`` (a new folder of this run when not given); in the report
    their person fields and description are null.
    """
    parsed = parse_records(_person_lines(spark, data_dir))
    target = quarantine or run_folder(spark, "person_text_report") + "/quarantine"
    bad_records(parsed).write.mode("errorifexists").parquet(target)
    return parsed.select(
        "line_id",
        utf16_length("value").alias("length"),
        "NAME",
        "AGE",
        "COUNTRY",
        describe_person("NAME", "AGE").alias("description"),
    )


# --------------------------------------------------------- typed records


def typed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """``person_id, NAME, AGE, COUNTRY`` with the declared order and types, values unchanged."""
    return _people(spark, data_dir)


def describe_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """``person_id, description``: ``Nom: <NAME> a <AGE>ans`` per record."""
    people = _people(spark, data_dir)
    return people.select("person_id", describe_person("NAME", "AGE").alias("description"))


def shift_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with ``AGE + 10``; a null age stays null."""
    return shift(_people(spark, data_dir), "AGE", 10)


def flag_adult(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record plus ``isAdult`` = ``AGE > 18`` (18 is not adult; null for null)."""
    return flag_above(_people(spark, data_dir), "AGE", ADULT_ABOVE, "isAdult")


def adult_flag_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``flag_adult``, through the session function ``isAdultUDF`` called by name."""
    register_is_adult(spark)
    return with_udf(_people(spark, data_dir), "isAdult", IS_ADULT_UDF, "AGE")


def person_dataset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with ``shifted_age`` and the adult flag by expression and by ``isAdultUDF``."""
    register_is_adult(spark)
    people = _people(spark, data_dir)
    shifted = people.withColumn("shifted_age", F.try_add(F.col("AGE"), F.lit(10)))
    flagged = flag_above(shifted, "AGE", ADULT_ABOVE, "isAdult")
    return with_udf(flagged, "isAdult_udf", IS_ADULT_UDF, "AGE")


def people_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """``COUNTRY, people``: records per exact country code, null as its own group."""
    return count_by(_people(spark, data_dir), "COUNTRY", "people")


def adults_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country code: ``people``, ``adults`` (> 18), ``non_adults`` (<= 18), ``unknown_age``."""
    age = F.col("AGE")
    return (
        _people(spark, data_dir)
        .groupBy("COUNTRY")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.count_if(age > ADULT_ABOVE).alias("adults"),
            F.count_if(age <= ADULT_ABOVE).alias("non_adults"),
            F.count_if(age.isNull()).alias("unknown_age"),
        )
    )


# ------------------------------------------------------- DuckDB statements

# Fields with Java split(",") rules and the reason a line is malformed.
_PARSE_STEPS = """
fields AS (
    SELECT line_id, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM person_lines
),
parsed AS (
    SELECT line_id, value, f,
           CASE WHEN len(f) < 3 THEN 'too_few_fields'
                WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+')
                          AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) THEN 'bad_age'
           END AS reason
    FROM fields
)
"""

PARSE_PERSON_LINES_SQL = (
    "WITH" + _PARSE_STEPS + "SELECT line_id, f[1] AS NAME, CAST(f[2] AS INTEGER) AS AGE, "
    "f[3] AS COUNTRY FROM parsed WHERE reason IS NULL"
)

PERSON_LINES_QUARANTINE_SQL = (
    "WITH" + _PARSE_STEPS + "SELECT line_id, value, reason FROM parsed WHERE reason IS NOT NULL"
)

PERSON_TEXT_REPORT_SQL = (
    "WITH" + _PARSE_STEPS + "SELECT line_id, "
    "CAST(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) "
    "AS INTEGER) AS length, "
    "CASE WHEN reason IS NULL THEN f[1] END AS NAME, "
    "CASE WHEN reason IS NULL THEN CAST(f[2] AS INTEGER) END AS AGE, "
    "CASE WHEN reason IS NULL THEN f[3] END AS COUNTRY, "
    "CASE WHEN reason IS NULL THEN 'Nom: ' || f[1] || ' a ' || CAST(CAST(f[2] AS INTEGER) AS VARCHAR) "
    "|| 'ans' END AS description FROM parsed"
)

TYPED_PEOPLE_SQL = "SELECT person_id, NAME, AGE, COUNTRY FROM people"

DESCRIBE_PERSONS_SQL = """
SELECT person_id,
       CASE WHEN AGE IS NOT NULL
            THEN 'Nom: ' || coalesce(NAME, 'null') || ' a ' || CAST(AGE AS VARCHAR) || 'ans' END
       AS description
FROM people
"""

SHIFT_AGE_SQL = "SELECT person_id, NAME, AGE + 10 AS AGE, COUNTRY FROM people"

FLAG_ADULT_SQL = "SELECT person_id, NAME, AGE, COUNTRY, AGE > 18 AS isAdult FROM people"

ADULT_FLAG_UDF_SQL = FLAG_ADULT_SQL

PERSON_DATASET_REPORT_SQL = """
SELECT person_id, NAME, AGE, COUNTRY, AGE + 10 AS shifted_age,
       AGE > 18 AS isAdult, AGE > 18 AS isAdult_udf
FROM people
"""

PEOPLE_BY_COUNTRY_SQL = "SELECT COUNTRY, count(*) AS people FROM people GROUP BY COUNTRY"

ADULTS_BY_COUNTRY_SQL = """
SELECT COUNTRY, count(*) AS people,
       count(*) FILTER (WHERE AGE > 18) AS adults,
       count(*) FILTER (WHERE AGE <= 18) AS non_adults,
       count(*) FILTER (WHERE AGE IS NULL) AS unknown_age
FROM people GROUP BY COUNTRY
"""
