"""License scans: templates of license texts found through their rarest words.

Each template is indexed by its rarest words and their positions.  Where a text holds
such words, every one of them says where the template would have to begin.  If enough
of them agree, and the license's key phrase stands there too, the text has the license,
even if some of its words were changed.  So only a few positions of each text are
looked at closely, however common the other words are.

Names of licenses are phrases that must stand word for word; they are found through
their rarest word as well.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrends.llm.native_words import words_of

#: Names of licenses.
NAMES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Further licenses by their key phrase and the text around it.  A name alone is its own text.
TEMPLATES = (
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("epl", "eclipse public license", "eclipse public license"),
    ("bsd", "bsd license", "bsd license"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc0", "cc0 1 0 universal", "cc0 1 0 universal"),
    ("bsd", "source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met"),
    ("mit", "hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction"),
    ("gpl", "published by the free software foundation",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license as published by the free software foundation"),
    ("apache", "compliance with the license",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
     "with the license"),
)
#: Words by which a template is indexed, and how many of them must agree on its place.
INDEXED, AGREEING = 8, 5


def document_frequencies(docs: DataFrame, vocabulary: list[str], text_col: str) -> dict[str, int]:
    """In how many documents each word of the (small) vocabulary occurs."""
    held = F.array_intersect(words_of(F.col(text_col)), F.array(*map(F.lit, vocabulary)))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count()
    return {row["word"]: row["count"] for row in counts.collect()}


def phrase_places(words: Column, spots: Column, phrase: list[str], anchor: int) -> Column:
    """Where the phrase starts, given the positions of rare words."""
    wanted = F.array(*map(F.lit, phrase))
    here = F.filter(
        spots,
        lambda at: (F.get(words, at) == phrase[anchor])
        & (at >= anchor)
        & (F.slice(words, F.greatest(at - anchor, F.lit(0)) + 1, len(phrase)) == wanted),
    )
    return F.transform(here, lambda at: (at - anchor).cast("long"))


def license_phrases(
    docs: DataFrame,
    names: tuple[tuple[str, str], ...] = NAMES,
    templates: tuple[tuple[str, str, str], ...] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: its id, n_words, name_places, name_labels, labels and score.

    ``name_places`` are the positions (words from 0) at which one of ``names`` starts.
    ``labels`` also has the licenses of which a text holds a template, changed words
    included.  ``score`` is 1 for a text with any label; otherwise the largest share
    of the rarity (inverse document frequency) of a phrase's words that the text holds
    at the right distances around the phrase's rarest word.  Null and empty texts have
    no words and score 0; repeated rows give equal rows.
    """
    phrases = [(label, phrase.split()) for label, phrase in (*names, *(t[:2] for t in templates))]
    wholes = [text.split() for _, _, text in templates]
    vocabulary = sorted({word for some in (*wholes, *(phrase for _, phrase in phrases)) for word in some})
    held_by = document_frequencies(docs, vocabulary, text_col)
    rarity = {word: 1 / (1 + held_by.get(word, 0)) ** 0.5 for word in vocabulary}
    anchors = [max(range(len(p)), key=lambda k: (rarity[p[k]], -k)) for _, p in phrases]
    indexed = [sorted(range(len(w)), key=lambda k, w=w: (-rarity[w[k]], k))[:INDEXED] for w in wholes]
    rare = {p[k] for (_, p), k in zip(phrases, anchors, strict=True)}
    rare = sorted(rare.union(*([w[k] for k in some] for w, some in zip(wholes, indexed, strict=True))))

    words, spots = F.col("words"), F.col("spots")
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    texts = texts.withColumn(
        "spots", F.array_compact(F.transform(words, lambda word, at: F.when(word.isin(rare), at)))
    )

    def share(phrase: list[str], anchor: int) -> Column:
        total = sum(rarity[word] for word in phrase)

        def found(at: Column) -> Column:
            parts = [
                F.when(F.get(words, at + (k - anchor)) == word, rarity[word] / total).otherwise(0.0)
                for k, word in enumerate(phrase)
            ]
            return F.when(F.get(words, at) == phrase[anchor], reduce(add, parts)).otherwise(0.0)

        return F.coalesce(F.array_max(F.transform(spots, found)), F.lit(0.0))

    places = [phrase_places(words, spots, p, k) for (_, p), k in zip(phrases, anchors, strict=True)]

    def starts(whole: list[str], places_of: list[int]) -> Column:
        """Where a template would begin by each of its rare words in the text, in order."""
        def by_word(k: int) -> Column:
            return F.transform(F.filter(spots, lambda at: F.get(words, at) == whole[k]), lambda at: at - k)

        return F.array_sort(F.concat(*map(by_word, places_of)))

    marked = texts.where(F.size("spots") > 0).select(
        "id",
        F.array(*map(starts, wholes, indexed)).alias("starts"),
        F.size("words").cast("long").alias("n_words"),
        F.array(*places).alias("places"),
        F.greatest(*(share(p, k) for (_, p), k in zip(phrases, anchors, strict=True)), F.lit(0.0)).alias("near"),
    )

    def present(t: int) -> Column:
        """Whether enough rare words agree on a place of template ``t`` that holds its key phrase."""
        found, key, length = F.col("starts")[t], F.col("places")[len(names) + t], len(wholes[t])
        enough = min(AGREEING, len(indexed[t]))
        agreed = F.filter(found, lambda start, k: F.get(found, k + (enough - 1)) == start)
        return F.exists(agreed, lambda start: F.exists(key, lambda at: at.between(start - 1, start + length)))

    def labelled(held: list[Column]) -> Column:
        return F.array_sort(F.array_distinct(F.array_compact(F.array(*held))))

    by_name = [F.when(F.size(F.col("places")[k]) > 0, F.lit(label)) for k, (label, _) in enumerate(names)]
    by_text = [F.when(present(t), F.lit(label)) for t, (label, _, _) in enumerate(templates)]
    marked = marked.withColumn("labels", labelled([*by_name, *by_text]))

    found = marked.select(
        F.col("id").alias(id_col),
        "n_words",
        F.flatten(F.slice("places", 1, len(names))).alias("name_places"),
        labelled(by_name).alias("name_labels"),
        "labels",
        F.when(F.size("labels") > 0, 1.0).otherwise(F.least("near", F.lit(1.0))).alias("score"),
    )
    nothing = F.array().cast("array<string>")
    others = texts.where(F.size("spots") == 0).select(
        F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("name_places"), nothing.alias("name_labels"),
        nothing.alias("labels"), F.lit(0.0).alias("score"),
    )
    return found.union(others)
