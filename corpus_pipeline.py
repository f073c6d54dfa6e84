"""From raw documents to packed token sequences, in five stages.

Every stage takes the session, the documents that the stage before it kept and
the folder of the other tables. Its result is written as Parquet and read again
by the next one, so a lost executor costs no more than the stage it worked on.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import remove_contaminated
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.toxicity import score_toxicity, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, does not reject."""
    model = train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score_toxicity(docs, model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs.doc_id == F.col("_dropped"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of one length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the steps are kept under ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{root}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
