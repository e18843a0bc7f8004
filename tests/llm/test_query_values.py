"""The corpus jobs on small odd tables against plain Python versions of what they promise.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from tabletrends.llm import queries

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOT_BLANK = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def digest(parts) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    words = ["".join("aeioustrnl"[k] for k in rng.integers(0, 10, 4)) for _ in range(300)]
    return " ".join(words[int(k)] for k in rng.integers(0, 300, n))


QUOTED = prose(50, 24)
TEXTS = [
    None, "", " \n\t", prose(1, 80), prose(1, 80), prose(2, 60).upper(),
    "short", "Mail ann@example.com or bob@example.co.uk, call +1 (555) 010-9999 now; host 10.0.0.5 and 999.1.1.1",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112\nor 10.0.0.5\n10.0.0.5\n\n10.0.0.5",
    "été naïve@exämple.org x@example.org \u4f60\u597d 8.8.8.8.8", "GNU General Public License and MIT license; CC-BY. apache  license",
    f"{prose(3, 40)} {QUOTED} {prose(4, 40)}", QUOTED.upper().replace(" ", ", "), f"{prose(5, 20_000)} a@b.cd {QUOTED}",
    "one two three " * 60, "# * $ % & | < >\nrow\nrow\n row", "Tiny Item", "tiny\u00a0item tiny item",
]
ITEMS = [
    ("a", QUOTED), ("b", QUOTED), ("c", " ".join(QUOTED.split()[5:15])), ("d", "tiny item"), ("d", "tiny item"),
    ("e", None), ("f", "..."), ("g", prose(60, 30)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    rows = [(k, text, [None, "x", "y"][k % 3], "en", len(text or "")) for k, text in enumerate(TEXTS)]
    schema = "doc_id long, text string, source string, lang string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def no_rows(spark, tables, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows_of(df, *names) -> dict:
    return {r["doc_id"]: tuple(r[n] for n in names) for r in df.collect()}


def test_benchmark_passages(spark, tables, no_rows):
    windows = {}
    for item, text in ITEMS:
        words = ALPHANUMERIC.findall(lowered(text))
        size = min(len(words), 10)
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(item)
    expected = {}
    for k, text in enumerate(TEXTS):
        words, hit, items = ALPHANUMERIC.findall(lowered(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit |= {*range(at, at + size)}
                    items |= found
        expected[k] = (len(words), len(hit), len(items), digest(sorted(items)), bool(hit))
    names = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert rows_of(queries.benchmark_contamination(spark, tables), *names) == expected
    assert sum(row[-1] for row in expected.values()) == 5
    assert queries.benchmark_contamination(spark, no_rows).count() == 0


def test_quality_counts(spark, tables, no_rows):
    expected = {}
    for k, text in enumerate(TEXTS):
        words, lines = NOT_BLANK.findall(text or ""), [x for x in (text or "").split("\n") if NOT_BLANK.search(x)]
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {at + j for at in range(len(words) - 2) if runs[tuple(words[at : at + 3])] > 1 for j in range(3)}
        expected[k] = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len({*lines}),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words),
        )
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = queries.document_quality(spark, tables)
    assert rows_of(found, *names) == expected
    assert found.where("base_failed and kept").count() == 0
    assert queries.document_quality(spark, no_rows).count() == 0


def test_license_names(spark, tables, no_rows):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    expected = {}
    for k, text in enumerate(TEXTS):
        words = ALPHANUMERIC.findall(lowered(text))
        places = [
            (at, label) for phrase, label in phrases.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected[k] = (len(words), len(places), min(starts, default=None), max(starts, default=None), labels)
    found = queries.license_scan(spark, tables)
    assert rows_of(found, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    assert expected[10][4] == "apache,cc-by,gpl,mit"
    assert all({*r["base_labels"].split(",")} <= {*r["labels"].split(",")} or not r["base_labels"] for r in found.collect())
    assert queries.license_scan(spark, no_rows).count() == 0


def test_word_baseline_of_the_language_model(spark, tables):
    tokens = {k: [*NOT_BLANK.findall(lowered(text)), None] for k, text in enumerate(TEXTS)}
    held_out = {k: crc32(str(k).encode()) % 5 == 1 for k in tokens}
    counts = Counter(t for k, text in tokens.items() if not held_out[k] for t in text)
    total = sum(counts.values())
    found = rows_of(
        queries.document_likelihood(spark, tables), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    for k, text in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in text)
        assert found[k][:4] == (held_out[k], len(text), sum(t in counts for t in text), total)
        assert found[k][4] == pytest.approx(base, rel=1e-9)
        assert found[k][5] < 0


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, kind, its name, end) of every address, card and phone number that a pattern finds."""
    def digits(found):
        return re.sub("[^0-9]", "", found)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted(
        (m.start(), k, name, m.end()) for k, (name, pattern, fits) in enumerate(kinds)
        for m in re.finditer(pattern, text) if fits(m[0])
    )


def test_personal_data_patterns(spark, tables):
    expected = {k: [f"{name}:{a}:{b}" for a, _, name, b in fixed_spans(text or "")] for k, text in enumerate(TEXTS)}
    found = queries.personal_data_spans(spark, tables).collect()
    assert {r["doc_id"]: r["base_sha256"] for r in found} == {k: digest(spans) for k, spans in expected.items()}
    for row in found:
        spans = [s for s in row["spans"].split(",") if s]
        assert {*expected[row["doc_id"]]} <= {*spans}
        assert Counter(s.split(":")[0] for s in spans) == +Counter({k: row[f"n_{k}"] for k in ("email", "ip", "card", "phone")})


def test_mix_targets(spark, tables, no_rows):
    size = {k: len(NOT_BLANK.findall(text or "")) for k, text in enumerate(TEXTS)}
    source = {k: [None, "x", "y"][k % 3] for k in size}
    total = Counter()
    for k, n in size.items():
        total[source[k]] += n
    weights, left, target = {"x": 5, "y": 2, None: 1}, 1.5 * sum(size.values()), {}
    while weights:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in weights if share[s] >= 2 * total[s]]
        if not full:
            target |= share
            break
        for s in full:
            target[s] = 2 * total[s]
            left -= target[s]
            del weights[s]
    found = queries.source_mix(spark, tables).collect()
    assert {r["doc_id"]: (r["size"], r["source_size"]) for r in found} == {k: (size[k], total[source[k]]) for k in size}
    assert all(r["target"] == pytest.approx(target[source[r["doc_id"]]]) for r in found)
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    assert queries.source_mix(spark, no_rows).count() == 0
