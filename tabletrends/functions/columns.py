"""Column-name helpers.

CSV headers may hold spaces, dots or backticks (``Country Name``), which
``F.col`` would read as nested-field paths.  Quoting every name in one place
keeps all operators safe for such headers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str | Column) -> Column:
    """A Column for ``name`` taken literally, or ``name`` itself if already a Column."""
    if isinstance(name, Column):
        return name
    return F.col(quote(name))
