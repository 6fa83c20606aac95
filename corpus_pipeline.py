"""From raw documents to token ids: filter, deduplicate, mask secrets, mix sources, encode.

Each stage takes the documents that the one before it kept and returns those it keeps,
with the columns of ``documents``; the last one adds the token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root
from quotaflow.llm import bpe, mixing, quality, secret_scan, simhash
from quotaflow.llm.queries import MAX_BITS, SHINGLE_WORDS, tokenizer_file

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).select(COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_each(docs, SHINGLE_WORDS, MAX_BITS).select(COLUMNS)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secret_scan.mask_secrets(docs, secret_scan.SecretForest.of_corpus(docs)).select(COLUMNS)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of smaller sources repeated to balance the sources."""
    return mixing.balance_sources(docs, keep_all=True).select(COLUMNS)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, and as text what the ids decode to; a missing text stays missing."""
    coded = bpe.tokenize(docs.select(COLUMNS), tokenizer_file("byte_bpe_50k.json"))
    return coded.withColumn("text", F.when(F.col("text").isNotNull(), F.col("decoded"))).drop("decoded")


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("secret scans", masked_documents),
    ("mixing sources to target weights", mixed_documents),
    ("BPE encoding and decoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents, each result written as Parquet and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
