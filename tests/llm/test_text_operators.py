"""Text operators against brute force, exact round trips and held-out accuracy.

All texts, licence lines and insults here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random

import corpus_pipeline
import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import license_blocks, prefix_tokens, scoring, simhash_anchors, source_mix
from shoplens.llm.queries import vocabulary_file

DOCS = "doc_id long, text string, source string, component string, key string"


def documents(spark, rows):
    """Rows of (doc_id, text, source) with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], DOCS)


ODD = [(1, None, "a"), (2, "", None), (3, " \n\t ", "a"), (None, "no id here at all", "b"),
       (4, "same words in two rows", "b"), (4, "same words in two rows", "b"),
       (5, "long " * 60_000, None), (6, "한국어 텍스트 \U0001f600 é", "c")]


def linked_classes(nodes, links):
    """Smallest member of each node's class, by plain union-find."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = [t for _, t, _ in ODD if t is None or len(t) < 1000] + ["One TWO three four", "a b"]
    for text in texts:
        assert simhash_anchors.text_fingerprint(text) % 2 ** 64 == plain_fingerprint(text)
    assert simhash_anchors.text_fingerprint("long " * 60_000) % 2 ** 64 == \
        xxhash.xxh64_intdigest(b"long long long", 42)


def test_linked_fingerprints_equal_all_pairs(spark):
    rng = random.Random(5)
    family = [rng.getrandbits(64)]
    for _ in range(400):  # near copies around one centre, so that anchors overflow
        bits = rng.sample(range(64), rng.randint(1, 3))
        family.append(rng.choice(family) ^ sum(1 << b for b in bits))
    single = [rng.getrandbits(64) for _ in range(200)]
    pairs = [s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for s in single[:100]]
    prints = sorted({p - 2 ** 64 if p >> 63 else p for p in family + single + pairs})
    found = simhash_anchors.linked_fingerprints(
        spark.createDataFrame([(p,) for p in prints], "fp long"), homes=8).collect()
    close = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:]
             if ((a ^ b) % 2 ** 64).bit_count() <= 2]
    assert all(((r.src ^ r.dst) % 2 ** 64).bit_count() <= 2 for r in found)
    assert linked_classes(prints, [(r.src, r.dst) for r in found]) == linked_classes(prints, close)


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, ODD)
    got = simhash_anchors.near_duplicates(docs).collect()
    assert len(got) == len(ODD)
    assert {r.component_id for r in got if r.fingerprint == "0" * 16} == {1}
    kept = simhash_anchors.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "5", "6", "None"]
    assert simhash_anchors.without_near_duplicates(docs.limit(0)).count() == 0


def test_encoding_equals_library(spark):
    with open(vocabulary_file(), "rb") as file:
        words = prefix_tokens.vocabulary(file.read())
    library = tiktoken.Encoding("own", pat_str=prefix_tokens.PATTERN, special_tokens={},
                                mergeable_ranks=words.ranks)
    rng = random.Random(1)
    for _ in range(1500):
        text = "".join(rng.choice("aeiouthnrs  '\n\t.,1é한çß\U0001f600") for _ in range(rng.randint(0, 40)))
        ids = words.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        start = rng.randint(0, len(text))
        stop, new = rng.randint(start, len(text)), rng.choice(["", "the", " ", "x 1"])
        changed, again = words.edit(text, ids, start, stop, new)
        assert changed == text[:start] + new + text[stop:] and again == words.encode(changed)
    table = words.last_tokens(b" tokenisation")
    assert words.last_tokens(b" tokenisation", table[:5]) == table


def test_encoding_round_trip_of_odd_rows(spark):
    docs = documents(spark, ODD)
    tokens = prefix_tokens.encoded(docs, vocabulary_file())
    back = prefix_tokens.decoded(F.col("ids"), tokens, vocabulary_file())
    got = sorted(bytes(r[0]) for r in tokens.select(back).collect())
    assert got == sorted((t or "").encode() for _, t, _ in ODD)


def test_license_scan(spark):
    docs = documents(spark, [
        *ODD, (10, "Mit-LICENSE x mit license\nSubmit license, apache\n\nLicense. émit license", "a"),
        (11, "some words\nThis text is licensed under CC BY-NC 4.0.\nmore", "a"),
        (12, "licensed\nunder\ncc\nby\nnc", "a")])
    got = {(r.doc_id, r.n_words): r for r in license_blocks.license_scan(docs).collect()}
    row = got[10, 11]
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (3, 0, 7, "apache,mit")
    noted = next(r for (doc, _), r in got.items() if doc == 11)
    assert (noted.n_base, noted.base_labels, noted.labels, noted.score) == (0, "", "cc-by-nc", 1.0)
    assert got[12, 5].labels == "cc-by-nc" and got[1, 0].first_word is None and got[5, 60_000].n_base == 0
    assert license_blocks.license_scan(docs.limit(0)).count() == 0


def test_first_phrase_after_wide_characters(spark):
    text = "\U0001f600" * 20 + " one two mit license"
    row = license_blocks.license_scan(documents(spark, [(1, text, "a")])).first()
    assert (row.n_words, row.first_word, row.last_word) == (5, 3, 3)


def test_template_blocks_equal_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(12)]
    texts = [rng.choices(vocabulary + ["other"] * 9, k=rng.randint(1, 60)) for _ in range(300)]
    templates = [(f"t{i}", " ".join(rng.sample(vocabulary, rng.randint(2, 6)))) for i in range(8)]
    docs = documents(spark, [(i, rng.choice(" \n").join(text), "a") for i, text in enumerate(texts)])
    got = {(r.doc_id, r.label) for r in
           license_blocks.template_blocks(docs, templates, contained=0.7).collect()}
    want = {(i, label) for i, words in enumerate(texts) for label, text in templates
            for at in range(len(words))
            if len(set(words[at:at + math.ceil(1.5 * len(text.split()))]) & set(text.split()))
            >= 0.7 * len(set(text.split()))}
    assert got == want


def test_notices_across_lines_but_not_scattered(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
              "of this software and associated documentation files (the \"Software\"), to deal\n"
              "in the Software without restriction, including")
    scattered = " filler".join("licensed under cc by nc".split(" ")).replace(" filler", " x" * 50 + " ")
    got = license_blocks.license_scan(documents(spark, [(1, notice, "a"), (2, scattered, "a")]))
    assert {r.doc_id: r.labels for r in got.collect()} == {1: "mit", 2: ""}


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, "word " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "c", None]))
            for i in range(3000)]
    docs = documents(spark, rows + ODD[:4])
    got = source_mix.mixed_sizes(docs, [3, 1, 2])
    assert got.count() == len(rows) + 4
    for r in got.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"),
                                       F.first("source_size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 20 and r.target <= 2 * r.size
    assert got.where("taken > 2 * size").count() == 0
    mixed = source_mix.mixed_documents(docs, [3, 1, 2])
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(source_mix.word_count(F.col("text")))).first()[0] == \
        got.agg(F.sum("taken")).first()[0]
    assert source_mix.mixed_sizes(docs.limit(0), [3, 1, 2]).count() == 0


@pytest.mark.parametrize("score, name, least", [(scoring.quality_scores, "quality", (0.95, 0.95)),
                                                (scoring.toxicity_scores, "toxic", (0.9, 0.8))])
def test_held_out_precision_and_recall(spark, data_dir, score, name, least):
    tables = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("label", F.lit("x"))
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    odd = documents(spark, ODD).select("doc_id", "text", "source")
    got = score(docs.unionByName(odd, allowMissingColumns=True), labels).cache()
    held = got.where("held_out").join(labels, "doc_id")
    both, found, real = held.agg(F.sum(F.col("predicted") * F.col(name)), F.sum("predicted"),
                                 F.sum(name)).first()
    assert both / found >= least[0] and both / real >= least[1]
    assert got.count() == docs.count() + len(ODD)
    assert got.where("score is null or score < 0 or score > 1").count() == 0
    assert score(docs.limit(0), labels).count() == 0


def test_pipeline_on_odd_rows(spark, data_dir, tmp_path):
    """Null and repeated ids, repeated rows, an empty table and columns that the stages use inside."""
    tables = os.path.join(data_dir, "sf0.001")
    docs = (spark.read.parquet(f"{tables}/documents.parquet")
            .withColumn("label", F.lit("x")).withColumn("score", F.lit(1)))
    odd = documents(spark, ODD).select("doc_id", "text", "source")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    for name, rows in (("odd", docs.unionByName(odd, allowMissingColumns=True)), ("none", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    assert corpus_pipeline.run(spark, f"{tmp_path}/odd").where("n_tokens > 0").count() > 50


def test_toxic_rows_are_dropped_by_their_own_text(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("doc_id", F.lit(None).cast("long"))
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = scoring.without_toxic(spark.read.parquet(f"{tables}/documents.parquet"), labels)
    assert scored.columns == docs.columns
    assert 0 < scored.count() < docs.count()
    assert scoring.without_toxic(docs, labels).count() == docs.count()  # nothing to learn from
