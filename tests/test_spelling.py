"""Names one typing error apart against a comparison of all pairs."""

from __future__ import annotations

import re
import unicodedata
from itertools import combinations, product

from tabletrends.operators.spelling import one_error_apart


def close(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) < len(b):
        return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))
    apart = [k for k in range(len(a)) if a[k] != b[k]]
    swap = len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    return len(a) == len(b) and (len(apart) == 1 or swap)


def all_pairs(names):
    return {tuple(sorted(pair, key=str.encode)) for pair in combinations(set(names), 2) if close(*pair)}


def test_every_single_error_is_found(spark):
    names = ["".join(p) for n in (1, 2, 3, 4) for p in product("ab𝛼", repeat=n)] + ["x" * 800, "x" * 799, "x" * 400 + "y" + "x" * 399]
    pairs = one_error_apart(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert len(pairs) == len(set(pairs)) and set(map(tuple, pairs)) == all_pairs(names)
