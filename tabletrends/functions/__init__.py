"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

They are built from built-in Spark SQL functions only, so they run inside
whole-stage code generation on the JVM.
"""

from tabletrends.functions.columns import col, quote
from tabletrends.functions.formatting import (
    describe_person,
    format_count,
    trend_equation,
)
from tabletrends.functions.numbers import (
    is_int32_text,
    parse_double,
    parse_long_truncating,
)
from tabletrends.functions.text import line_length, split_tokens, utf16_length

__all__ = [
    "col",
    "quote",
    "describe_person",
    "format_count",
    "trend_equation",
    "is_int32_text",
    "parse_double",
    "parse_long_truncating",
    "line_length",
    "split_tokens",
    "utf16_length",
]
