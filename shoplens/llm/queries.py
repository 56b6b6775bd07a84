"""Named queries over the text and vector tables: each a function ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (license_blocks, minhash_bits, phrase_growth, pivot_index, prefix_tokens,
                          scoring, simhash_anchors, source_mix, threshold_topk)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = [3, 1, 2]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default that of the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document by compression distance."""
    return scoring.toxicity_scores(table(spark, tables_dir, "documents"),
                                   table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a sparse ensemble of rules."""
    return scoring.quality_scores(table(spark, tables_dir, "documents"),
                                  table(spark, tables_dir, "labels"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the ids decoded."""
    file = vocabulary_file()
    tokens = prefix_tokens.encoded(table(spark, tables_dir, "documents"), file)
    back = prefix_tokens.decoded(F.col("ids"), tokens, file)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(back, 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_blocks.license_scan(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one, by a permutation index."""
    vectors = table(spark, tables_dir, "embeddings")
    return pivot_index.nearest_by_pivots(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every 100th vector, exactly."""
    vectors = table(spark, tables_dir, "embeddings")
    return threshold_topk.exact_top(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return simhash_anchors.near_duplicates(table(spark, tables_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return source_mix.mixed_sizes(table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def similar_shingle_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of those that share at least 80% of their four-word shingles."""
    return minhash_bits.near_duplicate_sets(table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most tellingly."""
    return phrase_growth.collocations(table(spark, tables_dir, "documents"))
