"""Quality and toxicity scores of a documents table, learned from a labels table.

Part of the labelled documents is held out by a checksum of doc_id and never
learned from, so that its labels can tell how good the scores are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm import rule_ensemble
from shoplens.llm import toxicity as compression
from shoplens.session import write_scratch

# Labelled documents read for the toxic and ordinary dictionaries, for each label.
DICTIONARY_DOCS = 4_000
TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents whose labels are kept for evaluation; a null doc_id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame, name: str, folds: int, fold: int) -> DataFrame:
    """One ``label`` per doc_id outside the held-out fold; conflicting labels are left out."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(name).isin(0, 1)
                         & ~held_out(F.col("doc_id"), folds, fold))
    return (known.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.min(name).alias("label"), F.max(name).alias("_other"))
        .where(F.col("label") == F.col("_other")).select("_doc", F.col("label").cast("int")
                                                         .alias("label")))


def labelled_texts(docs: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` documents with a known label, chosen by hash."""
    # The sample is bounded, so every executor can hold its ids and no other text is moved.
    sample = F.broadcast(known.orderBy(F.xxhash64("_doc"), "_doc").limit(most))
    texts = docs.select(F.col("doc_id").alias("_id"), "text").join(sample, F.col("_id") == F.col("_doc"))
    return write_scratch(texts.select("text", "label"), "labelled-texts")[0]


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1) -> Column:
    """Score column over ``text``: how likely it is toxic.  Null and empty texts have no toxic windows."""
    known, _ = write_scratch(training_labels(labels, "toxic", folds, fold), "labels")
    examples = [labelled_texts(docs, known.where(F.col("label") == label), DICTIONARY_DOCS)
                for label in (0, 1)]
    dictionaries = compression.fitted_dictionaries(examples[0].union(examples[1]))
    profile = compression.profile(F.col("text"), *dictionaries)
    sample = labelled_texts(docs, known, compression.CURVE_ROWS)
    return compression.fitted_curve(sample.select("label", profile.alias("profile")))(profile)


def quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> Column:
    """Score column over ``text``: how likely its quality is good.  Empty texts have statistics of 0."""
    known, _ = write_scratch(training_labels(labels, "quality", folds, fold), "labels")
    sample = labelled_texts(docs, known, rule_ensemble.TRAINING_ROWS)
    values = rule_ensemble.statistics(F.col("text"))
    sample = sample.select("label", values.alias("_values")).select("label", *[
        F.col("_values")[i].alias(name) for i, name in enumerate(rule_ensemble.STATISTICS)])
    return rule_ensemble.rule_score(*rule_ensemble.fitted_rules(sample), values)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 3,
                    fold: int = 1) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: toxic), one row per input row.

    Very long texts are read as a whole, in pieces of bounded size.  Repeated rows get equal
    scores, and other columns of ``docs`` play no part.
    """
    return with_prediction(docs, toxicity(docs, labels, folds, fold), folds, fold, TOXIC_FROM)


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5,
                   fold: int = 0) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good), one row per input row.

    Very long texts are read as a whole.  Repeated rows get equal scores, and other columns of
    ``docs`` play no part.
    """
    return with_prediction(docs, quality(docs, labels, folds, fold), folds, fold, GOOD_FROM)


def with_prediction(docs: DataFrame, score: Column, folds: int, fold: int,
                    least: float) -> DataFrame:
    return docs.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"),
                       score.alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without toxic ones: each row is judged by its own text, in one pass."""
    return docs.where(toxicity(docs, labels) < TOXIC_FROM)


def of_good_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` of good quality: each row is judged by its own text, in one pass."""
    return docs.where(quality(docs, labels) >= GOOD_FROM)
