"""From raw documents to token files: the stages that prepare a corpus for training a language model.

Each stage takes (spark, docs, root) with the documents that the one before it kept, and returns the documents that
go on, with the same columns.  The last one returns where each document lies in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import jobs, languages, leaks, mixing, set_join
from starforge.llm.tables import RunTables


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus is labelled with; without any label all documents go on."""
    if not docs.where("text is not null and lang is not null").head(1):
        return docs  # nothing to learn a language from, so nothing speaks against a document
    found = languages.language_of(F.col("text"), languages.learn_languages(docs))
    return docs.where(~found.getField("rejected"))


def one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return set_join.one_of_each_group(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return leaks.without_leaks(docs, jobs.read(spark, root, "benchmark"))


def target_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    return mixing.mix_documents(docs).select("doc.*")


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files and list the documents in them."""
    return jobs.token_files_of(spark, docs)


STAGES = [
    ("known languages", known_languages),
    ("one of similar", one_of_similar),
    ("no benchmark items", no_benchmark_items),
    ("target mix", target_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; each writes its result, which the next one reads."""
    tables = RunTables(spark, "pipeline")
    docs = jobs.read(spark, root, "documents")
    for _, stage in STAGES:
        docs = tables.keep(stage(spark, docs, root))
    return docs
