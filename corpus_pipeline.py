"""From raw documents to a training mix: five stages, each a function of (spark, docs, data_dir).

Every stage reads what the one before it kept.  All but the last return the columns
of ``documents``; the last adds how often the mix repeats each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrends.llm.decontaminate import without_benchmark
from tabletrends.llm.mixing import mixed_documents
from tabletrends.llm.near_duplicates import first_of_each_group
from tabletrends.llm.personal_data import redacted, trained_tagger
from tabletrends.llm.quality import quality
from tabletrends.llm.queries import SOURCE_WEIGHTS
from tabletrends.llm.stored import stored
from tabletrends.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(quality(F.col("text"))["kept"])


def unique_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return first_of_each_group(docs, size=5, percent=80)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def anonymous_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    clean = docs.withColumn("text", redacted(F.col("text"), trained_tagger(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents taken to meet the weights of their sources, and how often."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", unique_documents),
    ("benchmark decontamination", unseen_documents),
    ("personal data", anonymous_documents),
    ("source mix", training_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
