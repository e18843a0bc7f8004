"""Corpus operators on small rows, odd ones included, against plain Python versions.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import tabletrends.llm.near_duplicates as near_duplicates_module
from tabletrends.llm.decontaminate import benchmark_hits, without_benchmark
from tabletrends.llm.language_model import language_scores
from tabletrends.llm.licenses import license_phrases
from tabletrends.llm.mixing import mixed_documents, mixed_sources
from tabletrends.llm.near_duplicates import first_of_each_group, near_duplicates
from tabletrends.llm.personal_data import KINDS, best_set, pattern_spans, redacted, tagged_spans, trained_tagger, window_starts
from tabletrends.llm.quality import measure, one_byte_letters, quality
from tabletrends.llm.tagger import CharTagger
from tabletrends.llm.toxicity import patterns_in, toxicity_scores
from tabletrends.llm.url_filter import SOFT, STRICT, _automaton, count_terms, host_and_path, rule_for, url_terms
from tabletrends.llm.weak_quality import quality_scores

SCHEMA = "doc_id long, text string, source string, size string, id string"


def long_text(seed: int, n: int = 120) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join("aeioustrnl"[k] for k in rng.integers(0, 10, 5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, null, empty, blank, repeated, edited and one-word texts; clashing extra columns."""
    first, second = long_text(1), long_text(2)
    edited = [*first[:50], "changed", *first[51:]]
    texts = [
        " ".join(first), None, "", " \n\t", " ".join(edited), " ".join(second), " ".join(second).upper(),
        "word", "word", " ".join(long_text(3, 30_000)), "ÉTÉ été\u00a0x " + " ".join(second[:40]),
    ]
    rows = [(k, text, [None, "a", "b"][k % 3], "size", "id") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, nothing):
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}

    def shingled(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        return set(zip(words, words[1:], strict=False)) if len(words) > 1 else set(map(str, words))

    sets = {k: shingled(text) for k, text in rows.items()}
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, size=2).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert near_duplicates(nothing).count() == 0


def test_one_document_of_each_group_stays(docs):
    kept = first_of_each_group(docs, size=2)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 5, 7, 9, 10]


def test_rows_loaded_twice_stay_once(spark):
    rows = [(1, "one two three"), (1, "one two three"), (None, "four five"), (None, "four five"), (None, None), (2, "six")]
    kept = first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"), size=2)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({*rows}, key=str)


def templated(count: int, shared: int = 110, own: int = 20) -> list[str]:
    """Made-up pages: one template around words of their own; every tenth has a near copy."""
    template, pages = long_text(5, shared), []
    for k in range(count):
        if k % 10:
            pages.append(" ".join([*template[:60], *long_text(1000 + k, own), *template[60:]]))
        else:
            pages.append(pages[k // 2] + " more" if k else " ".join(template[:50] + long_text(999, 60)))
    return pages


def test_links_among_pages_of_one_template(spark, monkeypatch):
    """Crowded keys: all links are found, and few pairs are compared."""
    pages = templated(400)
    sets = [set(zip(words, words[1:], strict=False)) for words in map(str.split, pages)]
    group = list(range(len(pages)))
    for a, b in combinations(group[:], 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert len({*group}) > 300

    pairs, real = [], near_duplicates_module.crowded_pairs

    def counted(*args):
        found = real(*args)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates_module, "crowded_pairs", counted)
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, size=2).collect()}
    assert found == dict(enumerate(group))
    assert pairs and pairs[0] < 10 * len(pages)


def test_rare_shingles_miss_no_link(spark):
    """Unconnected texts of one template: every pair that is alike enough shares a rare shingle."""
    template, pages = long_text(5, 80), []
    for k in range(60):
        own = long_text(2000 + k // 4, 30)
        pages.append(" ".join([*template[: 80 - 3 * (k % 4)], *own[: 30 - k % 3], *long_text(3000 + k, k % 5)]))
    sets = [set(zip(words, words[1:], strict=False)) for words in map(str.split, pages)]
    linked = {
        (a, b) for a, b in combinations(range(60), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    texts = spark.createDataFrame(list(enumerate(pages)), "id long, text string")
    crowd = texts.select(F.col("id").alias("first"), F.col("id").alias("component"))
    found = {tuple(r) for r in near_duplicates_module.crowded_pairs(crowd, texts, 2, 80).collect()}
    assert linked and linked <= found
    assert len(found) < 60 * 59 / 4


def test_texts_that_strayed_from_a_group_of_copies_seldom_meet_it(spark):
    """Texts just too different from many near copies are not compared with each one of them."""
    original, texts, rng = long_text(7, 150), [], random.Random(3)
    for k in range(400):  # made-up edits: 4 words in a copy, 12 in a text that strayed
        words = list(original)
        for at in rng.sample(range(150), 4 if k < 300 else 12):
            words[at] = f"edit{k}x{at}"
        texts.append(" ".join(words))
    rows = [(k, 0 if k < 300 else k, text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, component long, text string")
    crowd = docs.select(F.col("id").alias("first"), "component")
    pairs = near_duplicates_module.crowded_pairs(crowd, docs.select("id", "text"), 2, 80).distinct().count()
    assert pairs < len(texts)


def joined_rows(df) -> list[int]:
    """The number of rows that each join made when ``df`` was collected last."""
    rows, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
        if "Join" in node.nodeName():
            rows.append(node.metrics().apply("numOutputRows").value())
    return rows


def test_members_of_a_group_meet_only_texts_that_fit(spark):
    """Sizes are compared before a group of copies is joined, not once for each of its members."""
    original, texts, rng = long_text(8, 150), [], random.Random(4)
    for k in range(400):  # made-up edits: 4 words in a copy, 12 in a text that strayed
        words = list(original)
        for at in rng.sample(range(150), 4 if k < 300 else 12):
            words[at] = f"edit{k}x{at}"
        texts.append(" ".join(words))
    rows = [(k, 0 if k < 300 else k, text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, component long, text string")
    crowd = docs.select(F.col("id").alias("first"), "component")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs = near_duplicates_module.crowded_pairs(crowd, docs.select("id", "text"), 2, 80)
        pairs.collect()
        made = joined_rows(pairs)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(made) == 3
    assert max(made) < len(texts)


def test_shingles_are_added_up_before_they_leave_a_task(spark):
    """Copies of one text give one row for each of its buckets, not one for each copy."""
    text = " ".join(long_text(9, 50))
    texts = spark.createDataFrame([(text,)] * 40 + [(None,)], "text string").coalesce(1)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = near_duplicates_module.texts_by_bucket(texts, 2)
        counts = [r["count"] for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(counts) == 40 * 49
    assert all(n % 40 == 0 for n in counts)
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_benchmark_passages(spark, docs, nothing):
    second = long_text(2)
    items = spark.createDataFrame(
        [(1, " ".join(second[20:32])), (2, "Word"), (3, None), (4, ""), (1, " ".join(second[20:32]))],
        "item_id long, text string",
    )
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in benchmark_hits(docs, items).collect()}
    assert found == {5: (12, ["1"]), 6: (12, ["1"]), 7: (1, ["2"]), 8: (1, ["2"]), 10: (12, ["1"])}
    assert without_benchmark(docs, items).count() == 6
    assert benchmark_hits(nothing, items).count() == 0
    assert benchmark_hits(docs, items.limit(0)).count() == 0


def test_license_phrases(spark, nothing):
    texts = ["Under the GNU General\nPublic License, or MIT License", "cc by-nc", "mit und ohne", None, "", "general public"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_words"], sorted(r["name_places"]), r["labels"]) for r in license_phrases(table).collect()}
    assert found[0] == (9, [2, 7], ["gpl", "mit"])
    assert found[1] == (3, [0], ["cc-by", "cc-by-nc"])
    assert [found[k] for k in (2, 3, 4, 5)] == [(3, [], []), (0, [], []), (0, [], []), (2, [], [])]
    assert license_phrases(nothing).count() == 0


def test_changed_license_texts(spark):
    """License notices with some words changed, and prose made up from the same words."""
    mit = (
        "Permission is hereby granted, free of charge, to anyone obtaining a copy of this program and associated "
        "documentation files (the Software), to deal in the Software without limitation"
    )
    bsd = (
        "Redistribution and usage in source and binary forms, with or without changes, are permitted provided that "
        "the following conditions are met:"
    )
    prose = " ".join(sorted(f"{mit} {bsd}".split(), key=lambda word: word[::-1]))
    keyless = mit.replace("free of charge", "at no cost")
    long = f"{'word ' * 30_000}{mit} {'word ' * 30_000}"
    table = spark.createDataFrame(list(enumerate([mit, bsd, prose, keyless, long])), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in license_phrases(table).collect()}
    assert found == {0: ["mit"], 1: ["bsd"], 2: [], 3: [], 4: ["mit"]}


def test_mix_meets_targets(spark, docs, nothing):
    rows = [(k, "w " * (k % 9 + 1), "abc"[k % 3] if k % 7 else None) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixed_sources(table, (5, 2, 1)).join(table.select("doc_id", "source"), "doc_id")
    sums = mix.groupBy("source").agg(
        F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target"),
        F.sum("size").alias("size"), F.max("repeats").alias("most"),
    ).collect()
    assert sum(r["target"] for r in sums) == pytest.approx(1.5 * sum(r["size"] for r in sums))
    assert all(abs(r["taken"] - r["target"]) <= 9 and r["most"] <= 2 for r in sums)
    assert mixed_sources(docs, (1,)).count() == docs.count()
    assert mixed_sources(nothing, (1,)).count() == 0
    assert mixed_documents(docs, (1,)).columns == [*docs.columns, "repeats"]


def test_quality_counts():
    text = "a b c a b c\n\na b c\nx#\nx#\n"
    assert measure(text.encode())[:6] == (11, 13, 2, 1, 9, True)
    assert measure(None)[:6] == measure(b"")[:6] == (0, 0, 0, 0, 0, True)
    prose = " ".join(long_text(4, 300)).encode()
    assert measure(prose)[-1] and not measure(b"same words again " * 90)[-1]


def test_compression_rejects_noise_and_repetition():
    """Texts made up for the test that the word rules alone would keep."""
    rng = np.random.default_rng(5)
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    noise = lambda n: " ".join("".join(signs[k] for k in rng.integers(0, 62, 5)) for _ in range(n))
    prose = lambda n: " ".join(long_text(6, n))
    again = " ".join([prose(1400), *long_text(7, 500), *long_text(7, 500)])
    for text in (noise(100), noise(250), noise(500), noise(3000), f"{prose(1400)} {noise(1400)}", again):
        found = measure(text.encode())
        assert not found[5] and not found[-1]
    assert all(measure(prose(n).encode())[-1] for n in (100, 250, 500, 3000))


def test_good_text_is_kept_in_other_alphabets():
    """Prose made up for the test, with its letters swapped for those of other alphabets."""
    for first in "аα":
        swap = {97 + k: chr(ord(first) + k) for k in range(26)}
        for n in (100, 250, 500, 3000):
            assert measure(" ".join(long_text(6, n)).translate(swap).encode())[-1]
        assert not measure(("same words again " * 90).translate(swap).encode())[-1]
    assert one_byte_letters("aé日".encode()) == b"a\xe9" + "日".encode()


def test_quality_column(docs, nothing):
    assert docs.where(quality(F.col("text"))["kept"]).columns == docs.columns
    assert nothing.where(quality(F.col("text"))["kept"]).count() == 0


def test_patterns_of_personal_data():
    text = "é bob@mail.example.org, 1.2.3.256 10.0.0.1 4111 1111 1111 1111 +1 (555) 010-9999 a@b"
    assert [(KINDS[k], text[a:b]) for a, k, b in pattern_spans(text)] == [
        ("email", "bob@mail.example.org"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999"),
    ]  # the card's run begins with the digit before it, and 17 digits fail the check
    assert pattern_spans("") == [] == pattern_spans("9" * 100_000)


def test_spans_reconcile_to_the_best_total():
    spans = [((0, 0, 5), 3.0), ((4, 1, 9), 4.0), ((9, 2, 12), 1.0), ((5, 3, 9), 2.0)]
    assert best_set(spans) == [(0, 0, 5), (5, 3, 9), (9, 2, 12)]


def test_tagger_learns_and_redaction_keeps_the_rest(spark):
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 5, (400, 12))
    tags = (np.roll(ids, 1, axis=1) == 3).astype(int)  # tagged after a certain character
    tags[:, 0] = 0
    tagger = CharTagger(2, hidden=8)
    tagger.fit(ids, tags, epochs=12, batch=50)
    assert (tagger.tag(ids)[0] == tags).mean() > 0.95

    table = spark.createDataFrame([("write to bob@example.org now",), (None,), ("",)], "text string")
    found = [r[0] for r in table.select(redacted(F.col("text"), CharTagger(9))).collect()]
    assert found == ["write to <EMAIL> now", None, ""]


def test_toxicity_on_held_out_texts(spark, nothing):
    plain = [" ".join(long_text(k, 40)) for k in range(600)]
    rows = [(k, text + (" blarghy fool" if k % 5 == 0 else ""), int(k % 5 == 0)) for k, text in enumerate(plain)]
    table = spark.createDataFrame([*rows, (600, None, 0), (601, "", 0)], "doc_id long, text string, toxic int")
    scores = toxicity_scores(table, table.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    wrong = scores.join(table, "doc_id").where((F.col("score") >= 0.7) != (F.col("toxic") == 1))
    assert wrong.count() == 0
    assert toxicity_scores(nothing, table).count() == 0


def test_language_scores(spark, docs, nothing):
    found = {r["doc_id"]: r for r in language_scores(docs, F.col("doc_id") < 9).collect()}
    assert len(found) == docs.count()
    assert found[1]["n_tokens"] == found[2]["n_tokens"] == found[3]["n_tokens"] == 1
    assert found[7]["score"] == found[8]["score"] < 0
    noise = spark.createDataFrame([(0, "solar linen tears"), (1, "#~}{|^ZQXJKV%$&")], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(noise.select(F.col("doc_id") + 100, "text"))
    bits = {r["doc_id"]: r["bits_per_byte"] for r in language_scores(both, F.col("doc_id") < 100).collect()}
    assert bits[100] < bits[101]
    assert language_scores(nothing, F.lit(True)).count() == 0


def test_scores_use_long_contexts(spark):
    """Each letter c to z follows from the five letters before it; the last two say little."""
    rng = np.random.default_rng(3)
    stems = [f"{k:05b}".translate({48: "a", 49: "b"}) + chr(99 + int(rng.integers(24))) for k in range(32)]
    word = lambda: "".join(stems[k] for k in rng.integers(0, 32, 4))
    table = spark.createDataFrame([(k, " ".join(word() for _ in range(40))) for k in range(160)], "doc_id long, text string")
    found = language_scores(table, F.col("doc_id") < 150).where("doc_id >= 150").collect()
    assert len(found) == 10 and all(r["bits_per_byte"] < 1.15 for r in found)


def test_trained_tagger_finds_new_values(spark):
    """Values made up for the test, in notations that no fixed pattern lists."""
    texts = [" ".join(long_text(seed, 90)) for seed in range(60)]
    tagger = trained_tagger(spark.createDataFrame([(t,) for t in texts], "text string"))
    values = [
        (3, "555-010-9999"), (3, "(212) 555-0147"), (3, "0301/5550123"), (0, "bob3 @ example.com"), (0, "ann_lee[@]mail.org"),
        (1, "10[.]20[.]130[.]5"), (1, "192 . 168 . 20 . 7"), (2, "4111.1111.1111.1111"), (3, "415.555.0163"), (0, "kim.fox(@)site.com"),
    ]
    others = ["2024-05-17 10:22:31", "$1299.95", "version 4.12.2031", "120,450,300", "0.120934857123"]
    rng, found, total = np.random.default_rng(1), 0, 0
    for _ in range(12):
        around = " ".join(long_text(int(rng.integers(1000, 2000)), 60))
        at = int(rng.integers(100, 200))
        place = lambda value: f"{around[:at]} {value} {around[at:]}"
        whole = [place(value) for _, value in values]
        spans = tagged_spans(whole, [pattern_spans(text) for text in whole], tagger)
        found += sum((at + 1, kind, at + 1 + len(value)) in some for (kind, value), some in zip(values, spans, strict=True))
        total += len(values)
        whole = [place(value) for value in others]
        assert not any(tagged_spans(whole, [pattern_spans(text) for text in whole], tagger))
    assert found >= 0.7 * total


def test_short_addresses_are_read():
    for address in ("10[.]0[.]0[.]5", "8 . 8 . 8 . 8"):  # made up for the test
        text = f"{'and so on ' * 20}{address}{' and so on' * 20}"
        at = text.index(address)
        assert any(s <= at and at + len(address) <= s + 96 for s in window_starts(text, []))
    assert window_starts("in 123 words", []) == []


def test_url_rules_and_terms(spark):
    urls = ["http://A.Example.org/es/1?q", "x://example.org/fr", "no scheme", None, "http://badexample.org", "http://org/"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    host, path = host_and_path(F.col("url"))
    rule, verdict = rule_for(host, path, [("allow", "org/"), ("block", "example.org/es/")])
    rows = [tuple(r) for r in table.orderBy("page_id").select(host, path, rule, verdict).collect()]
    assert rows == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/fr", "org/", "allow"),
        ("", "", None, None), ("", "", None, None), ("badexample.org", "", None, None), ("org", "/", "org/", "allow"),
    ]
    automaton = _automaton(STRICT, SOFT)
    assert count_terms("http://essex.example/free/win-free", automaton) == (0, 2)
    assert count_terms("http://porn.example/", automaton) == (1, 0)
    assert count_terms(None, automaton) == (0, 0)
    encoded = {"?q=free%20casino%20bonus": (0, 3), "?q=free+casino+bonus": (0, 3), "?to=%2Fporn.example": (1, 0), "?to=%25252Fporn": (1, 0)}
    assert {end: count_terms(f"http://host.example/{end}", automaton) for end in encoded} == encoded
    whole = ["http://host.example/search?q=porn", "http://host.example/out?to=casino-bonus", "http://host.example/free#ref=x", None]
    terms = spark.createDataFrame(list(enumerate(whole)), "page_id long, url string").orderBy("page_id")
    found = [tuple(r["t"]) for r in terms.select(url_terms(F.col("url")).alias("t")).collect()]
    assert found == [(1, 0), (0, 2), (0, 1), (0, 0)]


def test_weak_quality(spark, docs, nothing):
    prose = [" ".join(long_text(seed)) + "." for seed in range(20, 50)]
    junk = [" ".join(f"{word}$$%" for word in long_text(seed)) for seed in range(50, 56)]  # made-up noise
    table = spark.createDataFrame(list(enumerate([*prose, *junk, None, "", " \n"])), "doc_id long, text string")
    found = {r["doc_id"]: r for r in quality_scores(table).collect()}
    assert all(found[k]["score"] >= 0.5 for k in range(30))
    assert all(found[k]["score"] < 0.5 for k in range(30, 36))
    assert all(found[k]["score"] == 0 and found[k]["votes"] is None for k in range(36, 39))
    assert quality_scores(docs).count() == docs.count()
    assert quality_scores(nothing).count() == 0


def test_patterns_shared_by_words():
    found = patterns_in("Abcdef, abcdxy z")
    assert {"abcdef ", "abcd", "abcd+", "abcde", "z "} <= found
    assert "abcde+" not in found and "z" not in found
    assert patterns_in(None) == patterns_in("") == set()
