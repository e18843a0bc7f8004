"""Column expressions: tokens, lengths, number parsing and formatting."""

from __future__ import annotations

from tabletrends.functions import (
    describe_person,
    format_count,
    is_int32_text,
    parse_double,
    parse_long_truncating,
    split_tokens,
    trend_equation,
    utf16_length,
)

from plans import plan_text


def _one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_split_tokens_follows_java_split(spark):
    cases = {
        "x y": ["x", "y"],
        "x  y": ["x", "", "y"],
        " x": ["", "x"],
        "x  ": ["x"],
        "": [""],
        "   ": [],
        "x\ty": ["x\ty"],
        "\t": ["\t"],
        "a b c": ["a b", "c"],
        "  a  ": ["", "", "a"],
    }
    df = _one_column(spark, list(cases))
    got = {r.v: r.t for r in df.select("v", split_tokens("v").alias("t")).collect()}
    assert got == cases


def test_split_tokens_of_null_is_null(spark):
    df = _one_column(spark, [None])
    assert df.select(split_tokens("v").alias("t")).first().t is None


def test_utf16_length_counts_surrogate_pairs_twice(spark):
    # U+1F600 is outside the Basic Multilingual Plane; "é" is a decomposed accent.
    values = ["", "abc", "a\U0001F600b", "é", " \t ", "\U00010348\U00010348"]
    df = _one_column(spark, values)
    got = {r.v: r.n for r in df.select("v", utf16_length("v").alias("n")).collect()}
    assert got == {v: len(v.encode("utf-16-le")) // 2 for v in values}


def test_parse_long_truncating(spark):
    cases = {
        "12.7": 12,
        "-12.7": -12,
        "1e3": 1000,
        " 42 ": 42,
        "0012": 12,
        "..": None,
        "NaN": None,
        "": None,
        "1.2345e+06": 1234500,
        "9223372036854775807": 9223372036854775807,
        "9223372036854775808": None,
        "99999999999999999999": None,
        "inf": None,
        "1 234": None,
        None: None,
    }
    df = _one_column(spark, list(cases))
    got = {r.v: r.n for r in df.select("v", parse_long_truncating("v").alias("n")).collect()}
    assert got == cases


def test_parse_double_keeps_nan(spark):
    df = _one_column(spark, ["NaN", " 7.5 ", "x", None])
    got = {r.v: r.d for r in df.select("v", parse_double("v").alias("d")).collect()}
    assert got[" 7.5 "] == 7.5 and got["x"] is None and got[None] is None
    assert got["NaN"] != got["NaN"]


def test_is_int32_text(spark):
    cases = {
        "16": True,
        "+7": True,
        "-3": True,
        "007": True,
        "2147483647": True,
        "-2147483648": True,
        "2147483648": False,
        " 16": False,
        "16 ": False,
        "12.5": False,
        "1e2": False,
        "x": False,
        "": False,
        "١٢": False,
    }
    df = _one_column(spark, list(cases))
    got = {r.v: r.ok for r in df.select("v", is_int32_text("v").alias("ok")).collect()}
    assert got == cases


def test_describe_person(spark):
    df = spark.createDataFrame(
        [("Marco", 40), (None, 3), ("Lioma ", -1), ("Ana", None)], "name string, age int"
    )
    got = [r.d for r in df.select(describe_person("name", "age").alias("d")).collect()]
    assert got == ["Nom: Marco a 40ans", "Nom: null a 3ans", "Nom: Lioma  a -1ans", None]


def test_format_count_styles(spark):
    df = spark.createDataFrame([("lorum", 12), ("a,(b)\t", 6)], "w string, n bigint")
    rows = df.select(
        format_count("w", "n", "report").alias("r"), format_count("w", "n", "file").alias("f")
    ).collect()
    assert [(r.r, r.f) for r in rows] == [
        ("lorum : 12", "(lorum,12)"),
        ("a,(b)\t : 6", "(a,(b)\t,6)"),
    ]


def test_trend_equation_prints_four_decimals(spark):
    df = spark.createDataFrame([("A", 15.0, -30291.666666)], "k string, s double, i double")
    eq = df.select(trend_equation("k", "s", "i").alias("e")).first().e
    assert eq == "A: y = 15.0000x + -30291.6667"


def test_functions_stay_in_the_jvm(spark):
    df = _one_column(spark, ["a b"]).select(
        split_tokens("v"), utf16_length("v"), parse_long_truncating("v"), is_int32_text("v")
    )
    plan = plan_text(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
