"""Make training data from a documents table: filter, de-duplicate, mix and encode it.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of the documents table.

Texts are judged row by row, so null and repeated doc_ids do no harm; an empty
table gives an empty result, and further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import prefix_tokens, scoring, simhash_anchors, source_mix
from shoplens.llm.queries import SOURCE_WEIGHTS, table, vocabulary_file
from shoplens.session import write_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return scoring.without_toxic(docs, table(spark, tables_dir, "labels"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of good quality."""
    return scoring.of_good_quality(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_anchors.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Whole documents in the sources' target shares; some come twice."""
    return source_mix.mixed_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, number of tokens and token ids (little-endian 32-bit integers)."""
    tokens = prefix_tokens.encoded(docs, vocabulary_file())
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         "ids")


STAGES = [("toxicity", drop_toxic), ("quality", drop_low_quality),
          ("near duplicates", drop_near_duplicates), ("source mix", mix_sources),
          ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = write_scratch(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
