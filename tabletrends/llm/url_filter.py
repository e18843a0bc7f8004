"""URL filters: host and path rules, then a weighted vocabulary of URL terms.

The vocabulary is matched with one Aho-Corasick automaton over the whole
lower-cased URL, query and fragment included.  A hit counts only as a whole term: no
letter or digit may touch it, so "essex" holds no "sex".  Escapes such as ``%20`` are
decoded first, however often they were encoded.  One strict term, or several different
soft ones, block the URL.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabletrends.llm.native_words import lower_ascii

STRICT = (
    "porn", "porno", "xxx", "hentai", "camgirls", "escorts", "warez", "keygen", "torrents",
    "phishing", "malware", "spam", "pornografia", "pornographie", "pornos",
)
SOFT = (
    "sex", "sexy", "nude", "adult", "dating", "casino", "poker", "bet", "bets", "betting",
    "slots", "jackpot", "win", "pills", "viagra", "cialis", "crack", "serial", "cheap", "free",
    "loan", "payday", "bonus", "ads", "track", "tracker", "popup",
    "sexo", "apuestas", "gratis", "tragaperras", "sexe", "gratuit", "jeux", "wetten", "kostenlos", "gewinn", "kredit",
)
#: Different soft terms that block a URL.
SOFT_LIMIT = 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a URL without ``://``."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, rest, k), F.lit("")) for k in (1, 2))
    return lower_ascii(host), path


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls.

    ``rules`` pairs a verdict with a rule such as ``example.org/en/``.  A rule holds
    for its host and all subdomains where the path starts with the rule's path.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return found, verdict


def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for weight, terms in (("soft", soft), ("strict", strict)):
        for term in terms:
            automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


#: The percent sign of an escape that was itself encoded, once or more.
_ENCODED_AGAIN = re.compile("%(?:25)+(?=[0-9A-Fa-f]{2})")


def count_terms(url: str | None, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Different strict and soft terms that stand in the URL as whole words."""
    text, found = unquote(_ENCODED_AGAIN.sub("%", url or "")).lower(), set()
    for last, (term, weight) in automaton.iter(text):
        before, after = text[: last + 1 - len(term)][-1:], text[last + 1 : last + 2]
        if not before.isalnum() and not after.isalnum():
            found.add((term, weight))
    n_strict = sum(weight == "strict" for _, weight in found)
    return n_strict, len(found) - n_strict


def url_terms(url: Column, strict=STRICT, soft=SOFT) -> Column:
    """Struct of n_strict and n_soft for a URL column; null has no terms."""

    @F.pandas_udf("n_strict int, n_soft int")
    def counted(urls: pd.Series) -> pd.DataFrame:
        automaton = _automaton(strict, soft)
        return pd.DataFrame([count_terms(u, automaton) for u in urls], columns=["n_strict", "n_soft"])

    return counted(url)


def blocked(terms: Column, soft_limit: int = SOFT_LIMIT) -> Column:
    """Whether the counted terms block a URL."""
    return (terms["n_strict"] > 0) | (terms["n_soft"] >= soft_limit)
