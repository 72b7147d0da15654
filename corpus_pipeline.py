"""From raw documents to training sequences.

Toxic documents go, one document of each near-duplicate group stays, documents with benchmark items go, secrets are
blacked out, and the rest is tokenized and packed.  Every stage but the last returns the columns of its input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import decontamination, packing, secret_scan, shingle_join, toxicity
from adfunnel.llm.texts import read_table, small_batches
from adfunnel.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier, learned from the ``labels`` table, takes for toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    name = "_".join(["score", *docs.columns])  # longer than any column of the documents
    return toxicity.score_toxicity(docs, model, name).where(F.col(name) < toxicity.TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group."""
    small_batches(spark)
    return shingle_join.one_per_group(docs, run_dir(spark, "pipeline-groups"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the ``benchmark`` table."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put ``[secret]`` in place of every secret; all documents stay."""
    small_batches(spark)
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    small_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; what each returns is written as Parquet and read by the next."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
