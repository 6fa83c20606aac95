"""Corpus jobs over a folder of tables.  Each takes a session and that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm import bpe, decontamination, mixing, mtree, quality, secret_scan, simhash, unigram, warc, whitening

SHINGLE_WORDS, MAX_BITS = 3, 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret found in the documents, with the share of the forest's trees that say so."""
    docs = _table(spark, folder, "documents")
    return secret_scan.scan(docs, secret_scan.SecretForest.of_corpus(docs))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of BPE tokens, and digests of its ids and of the text they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.tokenize(docs, tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of tokens in its most probable segmentation."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", unigram.token_count(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken")).alias("n_tokens"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, those of smaller sources repeated so that large ones outweigh them less, in random order."""
    return mixing.balance_sources(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its record as read back from WARC archives."""
    return warc.round_trip(_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the quality classifier's score and decision."""
    return quality.scored(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    table = _table(spark, folder, "embeddings")
    vectors = table.select("vec_id", mtree.lattice(F.col("embedding")).alias("vector"))
    return mtree.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector and component: its whitened value, with the component's share of the variance.

    ``deviation`` is null where the exact sum needs more than 64 bits.
    """
    table = _table(spark, folder, "embeddings")
    vectors = table.select("vec_id", whitening.lattice(F.col("embedding"), 64, 1_000_000).alias("vector")).where("vector IS NOT NULL")
    rows, model, error = whitening.whiten(vectors, 32)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.centre.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words repeat ten words of a benchmark item, and which items."""
    found = decontamination.overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
