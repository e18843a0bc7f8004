"""Compare a Spark result with the same result stated in DuckDB SQL.

DuckDB reads the same Parquet tables, registered as views under their
names.  Rows are compared as multisets; doubles are compared after rounding
to a number of significant digits, since sums in a different order differ in
the last bits.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "corpus_lines",
    "person_lines",
    "people",
    "communes",
    "population_wide",
    "population_release",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value) or value == 0.0:
            return value + 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v), digits) for v in value.toArray())
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None):
        return value.replace(tzinfo=None)
    return value


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_matches(df, data_dir: str, sql: str, digits: int = 9) -> None:
    """Assert ``df`` has the oracle's column names and the same multiset of rows."""
    names, expected = duckdb_rows(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = normalized([tuple(r) for r in df.collect()], digits)
    want = normalized(expected, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: {sum((want - got).values())} missing, {sum((got - want).values())} "
            f"unexpected\nmissing: {missing}\nunexpected: {extra}"
        )
