"""Personal data in texts: fixed patterns, and a character tagger for other notations.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
their usual form.  The tagger is a bidirectional LSTM with CRF transitions.  It adds
the same kinds in forms that no pattern lists, such as a phone number without its
country code.  It reads overlapping windows wherever a text holds an ``@`` or four
digits that no pattern explains; every kind has one or the other, so no other place
can hold one.  Of all spans found in a document's windows, the set without overlaps
that has the highest total score stays.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrends.llm.tagger import CharTagger, char_ids

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match takes a whole run of digits, so none can start inside a run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW, STRIDE = 96, 48
#: Digits of a shorter number are no phone number.
LEAST_DIGITS = 7
#: Digits of the shortest value without an ``@``, an IP address such as 8.8.8.8.
WINDOW_DIGITS = 4
#: Documents whose text the training windows are cut from, and windows made.
SAMPLE_DOCUMENTS, EXAMPLES = 500, 2400
#: Characters of each of these texts that the Spark driver gets.
PIECE = 400

Span = tuple[int, int, int]  # start, place in KINDS, end


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns in order; those of different kinds may overlap."""
    found: list[Span] = []
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        low = domain.end() if domain else at + 1
        at = text.find("@", low)
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((m.start(), 1, m.end()))
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            if least <= m.end() - m.start() and least <= len(digits := digits_of(m[0])) <= most:
                if kind == 3 or passes_luhn(digits):
                    found.append((m.start(), kind, m.end()))
    return sorted(found)


# --- labelled spans to learn from -----------------------------------------------------


def _made_up(kind: int, rng: np.random.Generator) -> str:
    """An invented value of a kind in one of several notations."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda options: options[rng.integers(len(options))]
    name = lambda: "".join(pick("abcdefghijklmnoprstuvw") for _ in range(rng.integers(3, 9)))
    if kind == 0:
        at = pick(["@", "@", " @ ", "(@)", "[@]"])
        return f"{name()}{pick(['.', '_', ''])}{number(rng.integers(0, 3))}{at}{name()}.{pick(['com', 'org', 'example.net'])}"
    if kind == 1:
        return pick([".", ".", " . ", "[.]"]).join(str(rng.integers(1, 256)) for _ in range(4))
    if kind == 2:
        return pick(["", " ", "-", ".", "/"]).join(number(4) for _ in range(4))
    area, first, last = number(3), number(3), number(4)
    return pick([
        f"+1 ({area}) {first}-{last}", f"({area}) {first}-{last}", f"{area}-{first}-{last}",
        f"{area}.{first}.{last}", f"+{number(2)} {area} {first} {last}", f"0{area}/{first}{last}",
    ])


def _other(rng: np.random.Generator) -> str:
    """An invented string with digits or ``@`` that is no personal data."""
    letters = lambda n, of: "".join(of[k] for k in rng.integers(0, len(of), n))
    number = lambda n: letters(n, "0123456789")
    return [
        f"password={letters(16, '0123456789abcdef')}", f"AKIA{letters(16, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789')}",
        f"{number(4)}-{number(2)}-{number(2)} {number(2)}:{number(2)}:{number(2)}", f"version {number(1)}.{number(2)}.{number(4)}",
        f"{number(3)},{number(3)},{number(3)}", f"${number(4)}.{number(2)}", f"0.{number(12)}",
        f"/{letters(6, 'abcdefghij')}/{number(8)}.html", letters(32, "0123456789abcdef"), f"@{letters(7, 'abcdefghij')}",
    ][rng.integers(10)]


def examples(contexts: list[str], count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character ids with tags: invented values set into real text.

    Tag 0 is other text, 2k + 1 begins a value of kind k and 2k + 2 goes on.
    """
    rng = np.random.default_rng(seed)
    contexts = [c for c in contexts if len(c) > WINDOW] or ["and so on, as it was before that. " * 9]
    ids, tags = np.full((count, WINDOW), 97), np.zeros((count, WINDOW), int)
    for row in range(count):
        text = contexts[rng.integers(len(contexts))]
        at = rng.integers(0, len(text) - WINDOW)
        around = re.sub("[0-9@]+", "", text[at : at + WINDOW])
        kind = int(rng.integers(0, 6))
        value = _made_up(kind, rng) if kind < 4 else _other(rng)
        before = int(rng.integers(0, WINDOW - len(value))) if len(value) < WINDOW else 0
        line = char_ids(f"{around[:before]} {value} {around[before:]}"[:WINDOW])
        ids[row, : len(line)] = line
        if kind < 4:
            start = len(around[:before]) + 1
            tags[row, start : start + len(value)] = 2 * kind + 2
            tags[row, start] = 2 * kind + 1
    return ids, tags


def trained_tagger(docs: DataFrame, text_col: str = "text", epochs: int = 12) -> CharTagger:
    """A tagger fitted to values set into pieces of about ``SAMPLE_DOCUMENTS`` documents."""
    step = max(1, docs.count() // SAMPLE_DOCUMENTS)
    text = F.col(text_col)
    some = docs.where(text.isNotNull() & (F.pmod(F.xxhash64(text), F.lit(step)) == 0))
    spare = F.greatest(F.length(text) - PIECE, F.lit(1))
    piece = F.substring(text, (F.pmod(F.crc32(text.cast("binary")), spare) + 1).cast("int"), F.lit(PIECE))
    rows = some.select(piece.alias("t")).orderBy(F.xxhash64("t")).limit(SAMPLE_DOCUMENTS)
    tagger = CharTagger(2 * len(KINDS) + 1)
    tagger.fit(*examples([row["t"] for row in rows.collect()], EXAMPLES), epochs=epochs)
    return tagger


# --- reading texts ----------------------------------------------------------------------


def plausible(kind: int, value: str) -> bool:
    """Whether a tagged value has what every value of its kind has."""
    digits = digits_of(value)
    if kind == 0:
        return "@" in value and "." in value.partition("@")[2]
    if kind == 1:
        groups = re.findall("[0-9]+", value)
        return len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    if kind == 2:
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return LEAST_DIGITS <= len(digits) <= 15


def window_starts(text: str, taken: list[Span]) -> list[int]:
    """Starts of the windows that hold an ``@`` or enough digits outside ``taken`` spans."""
    marks = np.array([m.start() for m in re.finditer("[0-9@]", text)], int)
    for start, _, end in taken:
        marks = marks[(marks < start) | (marks >= end)] if len(taken) < 20 else marks
    if len(taken) >= 20:
        inside = np.zeros(len(text) + 1, np.int32)
        np.add.at(inside, [s for s, _, _ in taken], 1)
        np.add.at(inside, [e for _, _, e in taken], -1)
        marks = marks[np.cumsum(inside)[marks] == 0]
    cells = np.unique(np.concatenate([marks // STRIDE, marks // STRIDE - 1]))
    starts = np.maximum(cells, 0) * STRIDE
    held = np.searchsorted(marks, starts + WINDOW) - np.searchsorted(marks, starts)
    signs = np.array([k for k in marks if text[k] == "@"], int)
    signed = np.searchsorted(signs, starts + WINDOW) > np.searchsorted(signs, starts)
    return np.unique(starts[signed | (held >= WINDOW_DIGITS)]).tolist()


def best_set(found: list[tuple[Span, float]]) -> list[Span]:
    """The spans without overlaps whose scores add up to the most."""
    found = sorted(dict(found).items(), key=lambda one: one[0][2])
    ends = [span[2] for span, _ in found]
    best: list[tuple[float, int, int]] = [(0.0, -1, -1)]  # total, place of the last span, best before it
    for k, (span, score) in enumerate(found):
        before = bisect_right(ends, span[0], 0, k)
        take = best[before][0] + score
        best.append((take, k, before) if take > best[-1][0] else (best[-1][0], -1, k))
    chosen, at = [], len(found)
    while at > 0:
        _, k, before = best[at]
        chosen += [found[k][0]] if k >= 0 else []
        at = before
    return sorted(chosen)


def tagged_spans(texts: list[str], taken: list[list[Span]], tagger: CharTagger) -> list[list[Span]]:
    """For each text the spans that the tagger adds to those already taken."""
    places = [(k, s) for k, text in enumerate(texts) for s in window_starts(text, taken[k])]
    found: list[list[tuple[Span, float]]] = [[] for _ in texts]
    for at in range(0, len(places), 512):
        some = places[at : at + 512]
        ids = np.full((len(some), WINDOW), 97)
        for row, (k, start) in enumerate(some):
            line = char_ids(texts[k][start : start + WINDOW])
            ids[row, : len(line)] = line
        tags, scores = tagger.tag(ids)
        for row in np.flatnonzero((tags % 2 == 1).any(axis=1)):
            k, start = some[row]
            for first in np.flatnonzero(tags[row] % 2 == 1):
                kind, last = int(tags[row, first]) // 2, first + 1
                while last < WINDOW and tags[row, last] == 2 * kind + 2:
                    last += 1
                cut = (first == 0 and start > 0) or (last == WINDOW and start + WINDOW < len(texts[k]))
                a, b = start + int(first), min(start + int(last), len(texts[k]))
                clear = all(b <= s or e <= a for s, _, e in taken[k])
                cut |= texts[k][max(a - 1, 0) : a].isdigit() or texts[k][b : b + 1].isdigit()
                if not cut and clear and plausible(kind, texts[k][a:b]):
                    gain = scores[row, np.arange(first, last), tags[row, first:last]] - scores[row, first:last, 0]
                    found[k].append(((a, kind, b), float(max(gain.sum(), 0.01))))
    return [best_set(spans) for spans in found]


def personal_data(text: Column, tagger: CharTagger) -> Column:
    """Struct of two arrays of (start, kind, end): fixed patterns, and what the tagger adds.

    Positions count code points from 0, ends are exclusive, kinds are places in
    ``KINDS``.  Null and empty texts hold nothing.
    """
    spans = "array<struct<start:long, kind:int, end:long>>"

    @F.pandas_udf(f"fixed {spans}, added {spans}")
    def found(texts: pd.Series) -> pd.DataFrame:
        values = [text or "" for text in texts]
        fixed = [pattern_spans(text) for text in values]
        added = tagged_spans(values, fixed, tagger)
        named = lambda rows: [[{"start": s, "kind": k, "end": e} for s, k, e in row] for row in rows]
        return pd.DataFrame({"fixed": named(fixed), "added": named(added)})

    return found(text)


def redacted(text: Column, tagger: CharTagger) -> Column:
    """``text`` with every span replaced by its kind, such as ``<EMAIL>``; null stays null."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        values = [text or "" for text in texts]
        fixed = [pattern_spans(text) for text in values]
        out = []
        for text, old, new in zip(values, fixed, tagged_spans(values, fixed, tagger), strict=True):
            parts, at = [], 0
            for start, kind, end in sorted(old + new):
                if start >= at:
                    parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object).where(texts.notna(), None)

    return cleaned(text)
