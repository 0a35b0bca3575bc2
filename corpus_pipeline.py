"""A training corpus from raw documents: language, copies, benchmark passages, personal data, tokens.

Each stage is a function of (spark, docs, sf_dir) and works on all that the stage before it kept. ``run``
writes each result as Parquet under the shared folder of the session and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontaminate, disclosure, language, ngram_join
from tessera.session import persist_table
from tessera.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or with two likely languages go."""
    known = language.learn_dictionaries(docs)
    found = language.identify_languages(docs, known, names=("__lang", "__margin", "__rejected"))
    return found.where("NOT __rejected").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of copies and near copies (five-word shingles, similarity of 0.8), the smallest id stays.

    An id names a document: if rows share one, they go together, and of those with equal texts one stays.
    """
    groups = ngram_join.similar_classes(docs, size=5, percent=80)
    copies = persist_table(groups.where("component_id <> doc_id").select("doc_id").distinct(), "near-copies")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = persist_table(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("__id")), "repeated-ids")
    same = F.col("doc_id").eqNullSafe(F.col("__id"))
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = decontaminate.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(persist_table(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that give it away taken out of the text."""
    clean = disclosure.sanitise(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents (little-endian unsigned 32-bit integers) and their number."""
    return bpe.encode_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near_copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = persist_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
