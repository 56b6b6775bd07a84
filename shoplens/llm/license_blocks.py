"""Licence notices in texts: phrases, and places that hold nearly all words of a template.

Phrases are found where their words stand one after the other.  Notices are
found by an exact set-similarity join of overlapping text blocks with notice
templates: a text matches if at least ``CONTAINED`` of a template's distinct
words stand within ``REACH`` times the template's length, across line breaks.
Words are ordered by how few blocks of the whole table hold them.  A match must
then share one of a template's first, rarest words, so only blocks with such a
word are compared.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import write_scratch

CONTAINED = 0.9
# Notices have words of their own between those of the template, such as names and versions.
REACH = 1.5
# A word is a run of ASCII letters and digits and of all characters beyond ASCII.
LETTER = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Usual wording of licence notices, in lower case without punctuation.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files to deal in the software without "
            "restriction"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "licensed under the gnu general public license version"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
            "terms of the gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted"),
    ("cc-by", "licensed under a creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
]


def phrase_pattern(phrase: str) -> str:
    """Regular expression for a phrase's words in a row, whatever stands between them.

    The start of the first word is only looked at where the word stands.
    """
    first, *others = phrase.split()
    return rf"(?i){first}(?<!{LETTER}{first})" + "".join(f"{GAP}+{w}" for w in others) \
        + rf"(?!{LETTER})"


def words_before(text: Column, pattern: str, last: bool) -> Column:
    """Number of words before the first or last place of a pattern that the text holds."""
    head = F.regexp_extract(text, rf"(?s)^({'.*' if last else '.*?'}){pattern}", 1)
    return F.regexp_count(head, F.lit(f"{LETTER}+")).cast("long")


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """``docs`` rows with word and phrase counts, first and last place and the phrases' labels.

    A null text is empty.  Places count words from 0 and are null without any phrase.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = {phrase: phrase_pattern(phrase) for phrase in phrases}
    counted = docs.select(
        "doc_id", "text", F.regexp_count(text, F.lit(f"{LETTER}+")).cast("long").alias("n_words"),
        *[F.regexp_count(text, F.lit(p)).cast("long").alias(f"_{i}")
          for i, p in enumerate(patterns.values())])
    counts = [F.col(f"_{i}") for i in range(len(patterns))]

    def places(last: bool) -> Column:
        each = [F.when(n > 0, words_before(text, p, last))
                for n, p in zip(counts, patterns.values(), strict=True)]
        return F.array_max(F.array(*each)) if last else F.array_min(F.array(*each))

    labels = F.array_sort(F.array_distinct(F.array_compact(F.array(
        *[F.when(n > 0, F.lit(label)) for n, label in zip(counts, phrases.values(), strict=True)]))))
    return counted.select("doc_id", F.xxhash64("text").alias("_text"), "n_words",
                          reduce(add, counts).alias("n_base"), places(False).alias("first_word"),
                          places(True).alias("last_word"), labels.alias("_base"))


def reach(words: int) -> int:
    """How many words of a text in a row may hold a template of so many words."""
    return ceil(REACH * words)


def text_blocks(docs: DataFrame, vocabulary: list[str], longest: int) -> DataFrame:
    """Every text in overlapping blocks: their words and those in the vocabulary.

    A block has twice ``longest`` words and starts ``longest`` words after the
    one before, so any ``longest`` words in a row are together in a block.
    """
    words = F.array_remove(F.split(F.lower("text"), f"{GAP}+"), "").alias("all")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - longest, F.lit(1)), F.lit(longest))
    known = F.array(*[F.lit(w) for w in vocabulary])
    return (docs.select("doc_id", F.xxhash64("text").alias("_text"), words)
            .select("doc_id", "_text", F.explode(F.transform(
                starts, lambda at: F.slice("all", at, F.lit(2 * longest)))).alias("words"))
            .select("doc_id", "_text", "words", F.array_intersect("words", known).alias("known"))
            .where(F.size("known") > 0))


def template_blocks(docs: DataFrame, templates: list[tuple[str, str]],
                    contained: float = CONTAINED) -> DataFrame:
    """Texts and templates whose words they hold to the given share within the template's reach.

    Returns ``doc_id``, ``_text`` (hash of the text), ``label`` and
    ``containment``, the highest share in a block, for each block that matches.
    """
    spark = docs.sparkSession
    vocabulary = sorted({word for _, text in templates for word in text.split()})
    blocks = text_blocks(docs, vocabulary, max(reach(len(text.split())) for _, text in templates))
    # A row per word of the templates, which bounds the order and everything made from it.
    seen = blocks.select(F.explode("known").alias("word")).groupBy("word").count()
    every = spark.createDataFrame([(w,) for w in vocabulary], "word string")
    ranked = every.join(seen, "word", "left").select("word", (F.row_number().over(
        Window.orderBy(F.coalesce("count", F.lit(0)), "word")) - 1).alias("rank"))
    ranks, _ = write_scratch(ranked, "word-order")
    sets = (spark.createDataFrame([(i, label, reach(len(text.split())), word)
                                   for i, (label, text) in enumerate(templates)
                                   for word in sorted(set(text.split()))],
                                  "template int, label string, reach int, word string")
            .join(ranks, "word").groupBy("template", "label", "reach")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("_ranked"))
            .select("template", "label", "reach", F.col("_ranked.word").alias("wanted"))
            .withColumn("needed", F.ceil(F.size("wanted") * contained).cast("int")))
    # The join's index: the words of which a match must hold at least one.
    index, _ = write_scratch(sets.select("*", F.explode(F.slice(
        "wanted", F.lit(1), F.size("wanted") - F.col("needed") + 1)).alias("word")), "word-index")
    rare = index.agg(F.collect_set("word"))
    found = (blocks.select("*", F.explode(F.array_intersect("known", rare.scalar())).alias("word"))
             .join(F.broadcast(index), "word")  # a row per word of a template at most
             # A pair that shares several index words is kept at the first of them.
             .where((F.size(F.array_intersect("known", "wanted")) >= F.col("needed"))
                    & (F.array_intersect("wanted", "known")[0] == F.col("word"))))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.col("reach") + 1, F.lit(1)))
    most = F.array_max(F.transform(starts, lambda at: F.size(F.array_intersect(
        F.slice("words", at, F.col("reach")), F.col("wanted")))))
    return (found.select("*", most.alias("most")).where(F.col("most") >= F.col("needed"))
            .select("doc_id", "_text", "label", (F.col("most") / F.size("wanted"))
                    .alias("containment")))


def license_scan(docs: DataFrame, phrases: dict[str, str] | None = None,
                 templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence findings of every document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places
    of a phrase), ``first_word`` and ``last_word`` (of those places),
    ``base_labels``, ``labels`` (of phrases and notices) and ``score``: 1 with
    a phrase, else the highest containment of a matching notice, else 0.
    Null and empty texts have no words and no labels.
    """
    rows = phrase_places(docs, phrases or PHRASES)
    notices = (template_blocks(docs, templates or TEMPLATES)
               .groupBy(F.col("doc_id").alias("_doc"), F.col("_text").alias("_hash"))
               .agg(F.collect_set("label").alias("_more"), F.max("containment").alias("_share")))
    notices, _ = write_scratch(notices, "notices")
    joined = rows.join(notices, rows["doc_id"].eqNullSafe(notices["_doc"])
                       & (rows["_text"] == notices["_hash"]), "left")
    more = F.coalesce("_more", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("_base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_base", more)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0)))
        .alias("score"))
