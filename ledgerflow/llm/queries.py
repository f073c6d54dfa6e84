"""The operators applied to whole tables, with their default settings.

Each function takes the session and the folder of the tables and returns the
operator's result over every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import find_contamination
from ledgerflow.llm.exact_duplicates import exact_duplicates
from ledgerflow.llm.language import predict_language, train_language_model
from ledgerflow.llm.licenses import scan_licenses
from ledgerflow.llm.mixing import mixing_report
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.neighbours import nearest_neighbours
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.pages import extract_main_text
from ledgerflow.llm.toxicity import score_toxicity, train_toxicity_model


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _held_out(parts: int, part: int):
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources with weights 3, 1, 2 and half as many words again takes of each document."""
    return mixing_report(_read(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its coverage and where it stands."""
    return find_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_read(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(_read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside a fifth that is held out."""
    documents = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").where(~_held_out(5, 0))
    result = score_toxicity(documents, train_toxicity_model(documents, labels))
    return documents.select("doc_id", _held_out(5, 0).alias("held_out"), result.alias("r")).select(
        "doc_id", "held_out", F.col("r.score").alias("score"), (F.col("r.score") >= 0.5).cast("int").alias("predicted"),
        F.col("r.neighbours").alias("neighbours"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of one length."""
    return pack_documents(_read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from documents outside a third that is held out."""
    documents = _read(spark, folder, "documents")
    result = predict_language(documents, train_language_model(documents.where(~_held_out(3, 1))))
    return documents.select("doc_id", _held_out(3, 1).alias("held_out"), result.alias("r")).select(
        "doc_id", "held_out", F.col("r.lang").alias("lang_pred"), F.col("r.score").alias("score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(_read(spark, folder, "documents"), shingle_words=3, threshold=85)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts differ in white space only, and the document of each that stays."""
    return exact_duplicates(_read(spark, folder, "documents"))
