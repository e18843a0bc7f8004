"""The corpus jobs: one function of (spark, data_dir) per operator.

Each runs its operator over the whole table and adds compact columns (digests,
flags) that make results easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrends.llm.decontaminate import benchmark_hits
from tabletrends.llm.hard_negatives import hard_negatives
from tabletrends.llm.language_model import language_scores
from tabletrends.llm.licenses import license_phrases
from tabletrends.llm.mixing import mixed_sources
from tabletrends.llm.native_words import words_of
from tabletrends.llm.near_duplicates import near_duplicates
from tabletrends.llm.personal_data import KINDS, personal_data, trained_tagger
from tabletrends.llm.phrases import collocations
from tabletrends.llm.quality import quality
from tabletrends.llm.sharding import sharded
from tabletrends.llm.toxicity import toxicity_scores
from tabletrends.llm.url_filter import blocked, host_and_path, rule_for, url_terms
from tabletrends.llm.weak_quality import RULES, good, quality_scores
from tabletrends.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics, compression ratios and the verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", quality(F.col("text")).alias("q")).select("doc_id", "q.*")


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from weak labels, and the rules that object."""
    scores = quality_scores(read_table(spark, data_dir, "documents"))
    objections = [F.when(F.get("votes", F.lit(k)) == 0, name) for k, (name, _, _) in enumerate(RULES)]
    return scores.select(
        "doc_id", "score", good(F.col("score")).alias("kept"), F.concat_ws(",", *objections).alias("objections")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), size=2, percent=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


#: Weights that the sources take in turn, in the order of their names.
SOURCE_WEIGHTS = (5, 2, 1)

#: Hosts and paths with a fixed verdict; the longest fitting rule decides.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and spans as kind:start:end."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_data(F.col("text"), trained_tagger(docs)).alias("f")).select("doc_id", "f.*")
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(
            spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))
        ))

    everything = F.array_sort(F.concat("fixed", "added"))
    found_kinds = F.transform(everything, lambda s: s["kind"])
    counts = [
        (F.size(found_kinds) - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{kind}")
        for k, kind in enumerate(KINDS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"),
        listed(everything).alias("spans"), F.size("added").alias("n_added"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and sentences in every document, with the places of the names."""
    found = license_phrases(read_table(spark, data_dir, "documents"))
    places = F.col("name_places")
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.concat_ws(",", "name_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"), "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mix = mixed_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fixed rule and verdict for the URL of every page."""
    host, path = host_and_path(F.col("url"))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), URL_RULES)
    judged = pages.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("fixed"),
                          url_terms(F.col("url")).alias("terms"))
    by_terms = F.when(blocked(F.col("terms")), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("fixed", by_terms).alias("verdict"), "terms.*"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    sizes = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return sizes.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def fold(key: Column, folds: int) -> Column:
    """A stable part (0 to folds - 1) for every id."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is kept out of the training."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    scores = toxicity_scores(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of the ids is kept out of the training."""
    held_out = fold(F.col("doc_id"), 5) == 1
    scores = language_scores(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, and its place (``slot``) in the shard's file; shards have near-equal bytes."""
    rows = sharded(read_table(spark, data_dir, "documents"), shards=16)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most telling phrases of 2 to 5 words of every language."""
    return collocations(read_table(spark, data_dir, "documents"), least=100, longest=5, first=2000)


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three hard negatives for every anchor and each of its five positives.

    Every fiftieth id is an anchor.  Every seventh has its label moved to the next class,
    as label noise that the mining has to live with.
    """
    rows = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)
