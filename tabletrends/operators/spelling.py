"""Names one typing error apart, found without comparing all names.

Every name gets a key for each place at which an error can be: the name without the
character there, or with the two characters there in a fixed order.  Names with equal
keys differ at that place only, so few names ever share a key.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"


def compared_form(name: str) -> Column:
    """A name in lower case and composed Unicode form, without white space at its ends."""
    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")

    return F.regexp_replace(composed(F.lower(name)), f"^{_SPACE}+|{_SPACE}+$", "")


def one_error_apart(names: DataFrame) -> DataFrame:
    """``name, other_name`` for all pairs of the distinct ``name`` values with one error between them.

    An error is a character inserted, deleted or replaced, or two neighbouring ones
    swapped.  ``name`` comes first in byte order.
    """
    name, length = F.col("name"), F.length("name")
    letter = lambda k: F.substring(name, k, F.lit(1))
    before, after = lambda k: F.substring(name, F.lit(1), k - 1), lambda k: F.substring(name, k, length)
    places = names.select("name", F.explode(F.sequence(F.lit(1), length)).alias("k"))
    k = F.col("k")
    left_out = F.concat(before(k), after(k + 1))
    ordered = F.concat(before(k), F.least(letter(k), letter(k + 1)), F.greatest(letter(k), letter(k + 1)), after(k + 2))
    swapped = F.when((k < length) & (letter(k) != letter(k + 1)), F.md5(F.concat(F.lit("swap "), k, F.lit(" "), ordered).cast("binary")))
    replaced = F.md5(F.concat(F.lit("other "), k, F.lit(" "), left_out).cast("binary"))

    keys = places.select("name", F.explode(F.array_compact(F.array(replaced, swapped))).alias("key"))
    same_place = keys.alias("x").join(keys.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.name") < F.col("y.name")))
    longer = places.select(name.alias("longer"), F.md5(left_out.cast("binary")).alias("key"))
    inserted = longer.join(names.select(name.alias("shorter"), F.md5(name.cast("binary")).alias("key")), "key")
    return same_place.select(F.col("x.name").alias("name"), F.col("y.name").alias("other_name")).union(
        inserted.select(F.least("longer", "shorter"), F.greatest("longer", "shorter"))
    ).distinct()
