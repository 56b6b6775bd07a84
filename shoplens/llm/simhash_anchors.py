"""Near-duplicate documents by SimHash fingerprints compared at covering-code anchors.

A fingerprint summarises a text's word shingles in 64 bits; near copies
differ in few bits.  To find every pair within ``DISTANCE`` bits without
comparing all pairs, the first 46 bits are read as two 23-bit words of the
binary Golay code.  That code is perfect: every 23-bit word lies within
``RADIUS`` = 3 bits of exactly one codeword.  An anchor is a pair of
codewords.  Each fingerprint has one home anchor, and is copied to every
anchor that the home of a fingerprint within ``DISTANCE`` bits can be, which
is about 61.  Two linked fingerprints therefore always meet at an anchor,
where the full 64 bits are compared.

An anchor with more than ``HOMES`` homes (a large family of near copies) is
refined: its members meet at points one bit away instead.  Two fingerprints
are within 2 bits exactly if they share such a point, so the links found are
the same, but their number grows with the members, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import byte_blocks
from shoplens.operators.graph import connected_components
from shoplens.session import write_scratch

DISTANCE = 2
SHINGLE = 3
HOMES = 32
RADIUS = 3
CODE_BITS = 23
# Generator polynomial of the binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GENERATOR = 0b110001110101
SEED = 42


def text_fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and a text of fewer
    words than ``shingle`` is one shingle.  A bit is set if more than half
    of all shingles, repeats included, have it in their XXH64 hash.
    """
    counts, total, tail = np.zeros(64, np.int64), 0, []
    for block in byte_blocks((text or "").encode().lower()):
        words = tail + block.split()
        runs = zip(*(words[i:] for i in range(shingle)), strict=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)),
                             np.uint64)
        for part in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
        tail = words[-(shingle - 1):] if shingle > 1 else []
    if not total and tail:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(tail), SEED)).astype(np.int64))
    packed = np.packbits(counts * 2 > total, bitorder="little")
    return int(packed.view(np.int64)[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """``text_fingerprint`` as a column."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")
    return fingerprints(text)


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator; 0 for codewords."""
    rest = words.astype(np.int64)
    for bit in range(CODE_BITS - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


@cache
def nearby_codewords() -> list[np.ndarray]:
    """For each distance beyond the radius: by syndrome, the bit flips that lead to a codeword.

    Entry 0 has the single flip pattern of weight at most ``RADIUS``; entry
    d those of weight ``RADIUS + d``.  Rows are padded with -1.
    """
    tables = []
    for weights in [range(RADIUS + 1), *([RADIUS + d] for d in range(1, DISTANCE + 1))]:
        flips = np.array([sum(1 << b for b in bits) for w in weights
                          for bits in combinations(range(CODE_BITS), w)], np.int64)
        rest = syndrome(flips)
        order = np.argsort(rest, kind="stable")
        rest, flips = rest[order], flips[order]
        place = np.arange(len(rest)) - np.searchsorted(rest, rest)
        table = np.full((1 << 11, place.max() + 1), -1, np.int64)
        table[rest, place] = flips
        tables.append(table)
    return tables


def anchor_rows(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Anchors of 64-bit fingerprints: (row number, anchor, whether these are the homes)."""
    halves = [prints & ((1 << CODE_BITS) - 1), prints >> CODE_BITS & ((1 << CODE_BITS) - 1)]
    rests = [syndrome(h) for h in halves]
    tables = nearby_codewords()
    for first in range(DISTANCE + 1):
        for second in range(DISTANCE + 1 - first):
            left, right = tables[first][rests[0]], tables[second][rests[1]]
            row, i, j = np.nonzero((left >= 0)[:, :, None] & (right >= 0)[:, None, :])
            near = halves[0][row] ^ left[row, i], halves[1][row] ^ right[row, j]
            yield row, near[0] | near[1] << CODE_BITS, first == second == 0


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fp"].to_numpy(np.int64)
        for start in range(0, len(prints), 2048):
            part = prints[start:start + 2048]
            for row, anchor, home in anchor_rows(part):
                yield pd.DataFrame({"anchor": anchor, "fp": part[row], "home": home})


def linked_fingerprints(prints: DataFrame, homes: int = HOMES) -> DataFrame:
    """Links ``src``, ``dst`` that connect all fingerprints ``fp`` within ``DISTANCE`` bits.

    ``prints`` has distinct non-null values.  Not every close pair gets a row
    of its own, but every close pair is connected by rows of close pairs.
    """
    posts, _ = write_scratch(prints.mapInPandas(_anchors, "anchor long, fp long, home boolean"),
                             "anchors")
    few = Window.partitionBy("anchor").orderBy("fp")
    residents = (posts.where("home").withColumn("n", F.row_number().over(few))
                 .where(F.col("n") <= homes + 1)
                 .groupBy("anchor").agg(F.collect_list("fp").alias("residents")))
    residents, _ = write_scratch(residents.where(F.size("residents") > 0), "residents")
    met = posts.join(residents, "anchor")
    near = F.filter("residents", lambda r: (r < F.col("fp")) &
                    (F.bit_count(r.bitwiseXOR(F.col("fp"))) <= DISTANCE))
    # A pair meets at the home of each of the two, so the smaller one's home is enough.
    direct = (met.where(F.size("residents") <= homes).select("fp", F.explode(near).alias("other")))
    crowded = met.where(F.size("residents") > homes).select("fp").distinct()
    around = F.concat(F.array(F.col("fp")),
                      F.transform(F.sequence(F.lit(0), F.lit(63)),
                                  lambda b: F.col("fp").bitwiseXOR(F.call_function(
                                      "shiftleft", F.lit(1).cast("long"), b))))
    points, _ = write_scratch(crowded.select("fp", F.explode(around).alias("point")), "points")
    shared = (points.groupBy("point").agg(F.min("fp").alias("other"), F.max("fp").alias("last"))
              .where(F.col("other") != F.col("last")).select("point", "other"))
    shared, _ = write_scratch(shared, "shared-points")
    refined = points.join(shared, "point").where(F.col("fp") != F.col("other"))
    return direct.union(refined.select("fp", "other")).toDF("src", "dst").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Each document with its ``fingerprint`` and the group of near copies it belongs to.

    Returns ``doc_id``, ``text_hash``, ``fp`` (signed), ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest doc_id reachable over links.
    One row per input row: repeated rows stay, null and empty texts have
    fingerprint 0 and form a group like any other, and a null doc_id is
    only a component_id if its group has no other.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       fingerprint(F.col("text"), shingle).alias("fp"))
    rows, _ = write_scratch(rows, "fingerprints")
    prints, _ = write_scratch(rows.groupBy("fp").agg(F.min("doc_id").alias("least")), "prints")
    found = connected_components(linked_fingerprints(prints.select("fp")))
    grouped = (prints.join(found, prints["fp"] == found["node"], "left")
               .select("fp", "least", F.coalesce("component", "fp").alias("component")))
    grouped, _ = write_scratch(grouped, "grouped")
    least, _ = write_scratch(grouped.groupBy("component").agg(F.min("least").alias("component_id")),
                             "groups")
    named, _ = write_scratch(grouped.join(least, "component").select("fp", "component_id"),
                             "named")
    return rows.join(named, "fp").select(
        "doc_id", "text_hash", "fp",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each group of near copies: that of the smallest doc_id.

    Columns are those of ``docs``.  Of rows that share that doc_id, one with
    the smallest text hash stays.
    """
    rows = near_duplicates(docs, shingle)
    # Groups are told apart by component_id, or by fingerprint where no doc_id is known.
    first = rows.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp"))
                         .alias("unnamed")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("id"),
                       F.col("text_hash").alias("hash"))).alias("first"))
    first, _ = write_scratch(first.select("first.id", "first.hash").distinct(), "firsts")
    copies = rows.groupBy("doc_id", "text_hash").count().where(F.col("count") > 1).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    twice = first.join(copies, first["id"].eqNullSafe(copies["id"])
                       & (first["hash"] == copies["hash"]), "left_semi")
    twice, _ = write_scratch(twice, "repeated")
    once = first.join(twice, first["id"].eqNullSafe(twice["id"]) & (first["hash"] == twice["hash"]),
                      "left_anti")

    def rows_of(keys: DataFrame) -> DataFrame:
        return docs.join(keys, docs["doc_id"].eqNullSafe(keys["id"])
                         & (F.xxhash64(docs["text"]) == keys["hash"]), "left_semi")

    if twice.isEmpty():
        return rows_of(once)
    return rows_of(once).union(rows_of(twice).dropDuplicates(["doc_id", "text"]))
