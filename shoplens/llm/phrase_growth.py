"""Collocations: phrases whose words stand together far more often than apart.

Phrases grow word by word from the front, like the nodes of a tree.  A phrase
is scored at its weakest cut into two parts: ``SCALE * a / (l + r)``, with the
counts of the phrase and of both parts.  However a phrase p grows on, a cut inside
p has a left part that is known, and no count above that of p.  So the counts
of p and of its own beginnings bound the score of everything that begins with p.

The best pairs of words set a first floor for each language.  Only phrases whose bound
reaches the floor are grown further.  If enough phrases above the floor survive,
no other can be among the best; else the floor is lowered and growth goes on.

Each step reads the texts once and counts only what it needs.  A filter of fixed size
tells the readers which beginnings to follow: it may let others through, which are
counted in vain, but holds none back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import small_side
from shoplens.llm.word_arrays import JOIN, byte_kinds, mixed, text_chunks, words_of
from shoplens.session import remove_scratch, write_scratch

SCALE = 2_000_000
LONGEST = 4
FILTER_BITS = 1 << 25
BITMAP = 1 << 15  # bits in one of Spark's bitmaps
KINDS = byte_kinds(b" \t", b".,;:!?\n\v\f\r")


@dataclass
class PhraseFilter:
    """Bits set by two hashes of every phrase in a table; memory does not depend on their number."""

    bits: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseFilter:
        @F.pandas_udf("array<long>")
        def places(words: pd.Series) -> pd.Series:
            hashes = np.array([phrase_hash(w) for w in words], np.uint64)
            return pd.Series(list(np.stack(cls.places(hashes), axis=1)))

        place = phrases.select(F.explode(places("phrase")).alias("place"))
        maps = place.groupBy(F.expr(f"place div {BITMAP}").alias("map")).agg(
            F.bitmap_construct_agg(F.col("place") % BITMAP).alias("bits")).collect()
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for row in maps:
            start = row["map"] * BITMAP // 8
            bits[start:start + BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
        return cls(bits)

    @staticmethod
    def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = np.uint64(FILTER_BITS)
        return (hashes % size).astype(np.int64), ((hashes >> np.uint64(32)) % size).astype(np.int64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        one, two = (self.bits[p >> 3] >> (p & 7).astype(np.uint8) & 1 for p in self.places(hashes))
        return (one & two).astype(bool)


def phrase_hash(words: np.ndarray) -> np.uint64:
    """The same hash that a run of words gets when a text is read."""
    total = np.zeros(1, np.uint64)
    for word in np.asarray(words, np.int64).view(np.uint64):
        total = total * JOIN + word
    return mixed(total + np.uint64(len(words)))[0]


# What a phrase must hold to be counted: parts given by first word and length, with their filter.
Parts = list[tuple[int, int, PhraseFilter]]


def _counts(batches: Iterator[pa.RecordBatch], length: int, wanted: list[Parts],
            with_word: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        codes = langs.indices.to_numpy(zero_copy_only=False)
        for first_text, data, offsets in text_chunks(batch["text"]):
            words = words_of(data, offsets, KINDS)
            first = words.runs(length)
            if wanted:
                first = first[np.logical_or.reduce([np.logical_and.reduce(
                    [test.has(words.run_hashes(first + at, size)) for at, size, test in parts])
                    for parts in wanted])]
            code = codes[first_text + words.texts[first]]
            key = mixed(words.run_hashes(first, length) + code.astype(np.uint64))
            _, index, count = np.unique(key, return_index=True, return_counts=True)
            columns = [langs.dictionary.take(pa.array(code[index])), pa.array(count, pa.int64()),
                       *[pa.array(words.hashes[first[index] + i].view(np.int64)) for i in range(length)]]
            names = ["lang", "count", *[f"w{i}" for i in range(length)]]
            if with_word:
                at = first[index]
                columns.append(pa.array([data[a:b].tobytes().lower() for a, b in zip(
                    words.starts[at], words.ends[at], strict=True)], pa.binary()))
                names.append("word")
            yield pa.RecordBatch.from_arrays(columns, names)


def counted(docs: DataFrame, length: int, wanted: list[Parts] | None = None, least: int = 1,
            with_word: bool = False) -> DataFrame:
    """Count phrases of ``length`` words by language: ``lang``, ``phrase`` (word hashes), ``f``.

    ``wanted`` lists alternatives.  A phrase is counted at all its places or at none.
    """
    keys = [f"w{i}" for i in range(length)] + ["word"] * with_word
    schema = "lang string, count long, " + ", ".join(f"w{i} long" for i in range(length))
    found = docs.mapInArrow(lambda batches: _counts(batches, length, wanted or [], with_word),
                            schema + ", word binary" * with_word)
    sums = found.groupBy("lang", *keys).agg(F.sum("count").alias("f")).where(F.col("f") >= least)
    return sums.select("lang", F.array(*keys[:length]).alias("phrase"), "f",
                       *[F.col("word").cast("string").alias("word")] * with_word)


def ratio(part: Column, whole: Column) -> Column:
    """floor(SCALE * part / whole), exact also where the product passes 64 bits."""
    return F.call_function("div", part.cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(7,0)"),
                           whole.cast("decimal(20,0)"))


def head(words: int | Column) -> Column:
    return F.slice("phrase", 1, words)


def scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """``phrases`` with ``bound`` and with ``score``, ``k``, ``l`` and ``r`` of their weakest cut.

    ``known`` has the counts of shorter phrases.  ``missing`` tells how many cuts lack a count;
    these are left out of the score, which may then be too high.
    """
    size = F.size("phrase")
    cuts = phrases.select("lang", "phrase", "f", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    left = known.select("lang", F.col("phrase").alias("_left"), F.col("f").alias("l"))
    right = known.select("lang", F.col("phrase").alias("_right"), F.col("f").alias("r"))
    cuts = (cuts.withColumn("_left", head(F.col("k")))
            .withColumn("_right", F.slice("phrase", F.col("k") + 1, size - F.col("k")))
            .join(left, ["lang", "_left"], "left").join(right, ["lang", "_right"], "left"))
    score = ratio(F.col("f"), F.col("l") + F.col("r"))
    weakest = F.min(F.when(score.isNotNull(), F.struct(score.alias("score"), "k", "l", "r")))
    return (cuts.groupBy("lang", "phrase", "f").agg(
        weakest.alias("cut"), F.min(ratio(F.col("f"), F.col("l") + F.col("f"))).alias("bound"),
        F.count_if(score.isNull()).alias("missing"))
        .select("lang", "phrase", "f", "bound", "missing", "cut.*"))


def without_contained(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that mostly stand inside one that is a word longer."""
    size = F.size("phrase") - 1
    inner = longer.select("lang", "f", F.explode(F.array(head(size), F.slice("phrase", 2, size)))
                          .alias("phrase"))
    most = inner.groupBy("lang", "phrase").agg(F.max("f").alias("_longer"))
    return (phrases.join(most, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("_longer") < percent * F.col("f"), F.lit(True)))
            .drop("_longer"))


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, contained: int = 80) -> DataFrame:
    """The ``top`` collocations of two to four words in each language.

    A-Z count as small letters; punctuation and line ends part pieces that no phrase crosses, and
    spaces and tabs part words.  A phrase needs ``least`` places, overlapping ones included.  Its
    score is that of the weakest cut, the earliest of equal ones.  Phrases are dropped if a
    longer one of at least ``least`` places that contains them has ``contained`` percent of their count.

    ``docs`` has ``text`` and ``lang``; a null language counts as ``und`` and a null text as
    empty.  Repeated rows count each time; other columns play no part.  Returns ``lang``, ``rank`` from 1,
    ``phrase``, ``a`` (places of the phrase), ``l`` and ``r`` (of its parts), ``n`` (all words of the
    language) and ``score``, by falling score, then falling ``a``, then the phrase's bytes.
    """
    spark, paths = docs.sparkSession, []

    def kept(df, name):
        df, path = write_scratch(df, name)
        paths.append(path)
        return df

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.col("text").cast("string").alias("text"))
    words = kept(counted(texts, 1, with_word=True), "words")
    common = PhraseFilter.of(words.where(F.col("f") >= least))
    pairs = kept(counted(texts, 2, [[(0, 1, common), (1, 1, common)]], least), "pairs")
    known = words.where(F.col("f") >= least).select("lang", "phrase", "f").union(pairs)
    scored_pairs = kept(scored(pairs, known), "scored-pairs")

    depth = 2 * top
    while True:
        order = Window.partitionBy("lang").orderBy(F.col("score").desc())
        floors = (scored_pairs.select("lang", "score", F.row_number().over(order).alias("n"))
                  .where(F.col("n") <= depth).groupBy("lang")
                  .agg(F.when(F.count(F.lit(1)) == depth, F.min("score")).otherwise(0).alias("floor")))
        floors = kept(floors, "floors")

        def above(phrases, column):
            return phrases.join(small_side(floors), "lang").where(F.col(column) >= F.col("floor"))

        def grown(phrases, length):
            """Phrases one word longer: what begins with a promising one or ends with a good one."""
            ahead = PhraseFilter.of(above(phrases, "bound"))
            good = PhraseFilter.of(above(phrases, "score"))
            return kept(counted(texts, length, [[(0, length - 1, ahead)], [(1, length - 1, good)]], least),
                        "grown")

        triples = grown(scored_pairs, 3)
        scored_triples = kept(scored(triples, known), "scored-triples")
        fours = grown(scored_triples, LONGEST)
        # The last three words of a good phrase may not have been counted yet.
        open_fours = kept(above(scored(fours, known.union(triples)), "score").where("missing > 0")
                          .select(F.slice("phrase", 2, 3).alias("phrase")).distinct(), "open")
        if not open_fours.isEmpty():
            rest = counted(texts, 3, [[(0, 3, PhraseFilter.of(open_fours))]], least)
            triples_too = kept(rest.union(triples).distinct(), "triples")
        else:
            triples_too = triples
        scored_fours = scored(fours, known.union(triples_too)).where("missing = 0")
        best = above(scored_pairs.union(scored_triples).union(scored_fours), "score")
        best = kept(without_contained(best, triples.union(fours), contained), "best")
        unsettled = (floors.where("floor > 0").join(best.groupBy("lang").count(), "lang", "left")
                     .where(F.coalesce("count", F.lit(0)) < top))
        if unsettled.isEmpty():
            break
        depth *= 4

    named = (best.select("lang", "phrase", F.posexplode("phrase").alias("at", "word_hash"))
             .join(words.select("lang", F.element_at("phrase", 1).alias("word_hash"), "word"),
                   ["lang", "word_hash"])
             .groupBy("lang", "phrase").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("_words"))
             .select("lang", "phrase", F.concat_ws(" ", "_words.word").alias("text")))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("f").desc(), "text")
    out = (best.join(named, ["lang", "phrase"]).withColumn("rank", F.row_number().over(order))
           .where(F.col("rank") <= top).join(totals, "lang")
           .select("lang", "rank", F.col("text").alias("phrase"), F.col("f").alias("a"), "l", "r", "n",
                   F.col("score").cast("long").alias("score")))
    out, _ = write_scratch(out, "collocations")
    for path in paths:
        remove_scratch(spark, path)
    return out
