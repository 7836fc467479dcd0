"""The corpus operators applied to the tables of a folder; each job takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import languages, leaks, licences, mixing, packing, pages, repeats, set_join, token_files, toxicity, vectors


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of all documents by their id, which no model learns from; rows without id are not among them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.75 or more of their five-word shingles."""
    return set_join.similar_documents(read(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def cut_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes or more that occur elsewhere."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.high - s.low)
    return repeats.cut_repeats(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_files_of(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents as token files, read them back and sum up what each one holds."""
    ids = token_files.read_tokens(spark, token_files.write_tokens(docs, tokenizer_file()))
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_to_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document in the token files of the whole table."""
    return token_files_of(spark, read(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in sequences of 1024 tokens."""
    pieces = packing.token_pieces(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024, 2)
    digests = pieces.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(digests, 1024)


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more."""
    return vectors.near_vectors(read(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of each web page."""
    return pages.extract_text(read(spark, root, "pages"))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return leaks.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark")).drop("text_key")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by models of those that are not held out."""
    docs = read(spark, root, "documents")
    models = languages.learn_languages(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    found = docs.select("doc_id", held_out().alias("held_out"), languages.language_of(F.col("text"), models).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """A sample of a third of all tokens in which rare sources, languages and topics weigh more."""
    return mixing.mix_documents(read(spark, root, "documents")).select("doc.doc_id", "doc.source", "doc.lang", "topic", "n_tokens", "probability")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, by a model of those that are not held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs.where(~held_out()), read(spark, root, "labels"))
    scored = model.score(docs.withColumn("held_out", held_out()))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return licences.learn_licences(docs).find(docs)
