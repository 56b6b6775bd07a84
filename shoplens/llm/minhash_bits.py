"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets.

Under a random order of all shingles, two sets have the same smallest shingle
with a probability equal to their Jaccard similarity.  A document keeps
``BANDS * BAND`` such minima under different orders.  Documents that agree in
all minima of a band meet in a bucket.  Of each minimum only ``BITS`` low bits
are kept in a packed signature; counting the equal ones, less those equal by
chance, estimates the similarity of two documents that met.  Pairs that may
reach the threshold are compared on their full sets.

With the default numbers a pair just at the threshold meets in no bucket in 3 of
a million cases, and is estimated too low in about as many.

Equal sets count as one throughout.  A pair that meets in several buckets is
compared in the first only.  A crowded bucket is cut in slots of about
``CROWD`` members and each two slots meet in a group of their own, so no task
holds a whole bucket, and a group returns at most one link per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import small_side
from shoplens.llm.word_arrays import JOIN, byte_kinds, mixed, text_chunks, words_of
from shoplens.operators.graph import connected_components
from shoplens.session import remove_scratch, write_scratch

SHINGLE = 4
PERCENT = 80
BANDS = 32
BAND = 5
BITS = 2
MINIMA = BANDS * BAND
# How far below the threshold an estimate may lie: about 4.5 standard deviations.
MARGIN = 0.17
CROWD = 1024
PAIRS_AT_ONCE = 1 << 18
SPACES = byte_kinds(b" \t\n\v\f\r")
LOW_BITS = np.uint64(0x5555555555555555)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of some texts, ascending within each, and where each text's begin.

    A text of fewer words than ``length`` has its whole word sequence as one
    shingle; a text without words has none.
    """
    words = words_of(data, offsets, SPACES)
    first = words.runs(length)
    texts, hashes = words.texts[first], words.run_hashes(first, length)
    counts = np.bincount(words.texts, minlength=len(offsets) - 1)
    begins = np.cumsum(counts) - counts
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        texts = np.append(texts, short)
        hashes = np.append(hashes, words.run_hashes(begins[short], size))
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], np.searchsorted(texts[new], np.arange(len(offsets)))


def set_keys(hashes: np.ndarray, begins: np.ndarray) -> list[bytes | None]:
    """A 128-bit key of each set, the same for equal sets; None for an empty set."""
    full = np.flatnonzero(np.diff(begins))
    keys: list[bytes | None] = [None] * (len(begins) - 1)
    if len(full):
        sums = np.stack([np.add.reduceat(mixed(hashes ^ np.uint64(salt)), begins[full])
                         for salt in (1, 2)], axis=1)
        for i, key in zip(full, sums, strict=True):
            keys[i] = key.tobytes()
    return keys


def minima(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each set its smallest member under each order; rows of empty sets mean nothing."""
    out = np.zeros((len(begins) - 1, MINIMA), np.uint64)
    full = np.flatnonzero(np.diff(begins))
    orders = mixed(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)).reshape(2, -1)
    for i in range(MINIMA if len(full) else 0):
        out[full, i] = np.minimum.reduceat(hashes * (orders[0, i] | np.uint64(1)) + orders[1, i],
                                           begins[full])
    return out


def packed_bits(smallest: np.ndarray) -> np.ndarray:
    """The low ``BITS`` of all minima, 32 to a 64-bit number."""
    low = (mixed(smallest) & np.uint64(2 ** BITS - 1)).reshape(len(smallest), -1, 64 // BITS)
    return np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)


def band_keys(smallest: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, different in each."""
    rows = smallest.reshape(len(smallest), BANDS, BAND)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND):
        key = mixed(key * JOIN + rows[:, :, i])
    return key


def estimated(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity by equal signature bits, corrected for those that agree by chance."""
    differ = left ^ right
    differ = np.bitwise_count((differ | differ >> np.uint64(1)) & LOW_BITS).sum(axis=1)
    chance = 2.0 ** -BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def _signed(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch["text"]):
            hashes, begins = shingle_sets(data, offsets, shingle)
            smallest = minima(hashes, begins)
            rows = batch.slice(first, len(begins) - 1)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["text_hash"], pa.array(np.diff(begins), pa.int64()),
                 pa.array(set_keys(hashes, begins), pa.binary()),
                 pa.array([r.tobytes() for r in packed_bits(smallest)], pa.binary()),
                 pa.array(list(band_keys(smallest).view(np.int64)), pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "set_key", "bits", "bands"])


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Each document's set size, set key, signature and band keys, without its text."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _signed(batches, shingle),
                           f"doc_id {id_type}, text_hash long, n_shingles long, set_key binary, "
                           "bits binary, bands array<long>")


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Join sorted batches so that rows with the same ``key`` stay together."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        last = np.logical_and.reduce([(rows[k] == rows[k].iloc[-1]).to_numpy() for k in key])
        cut = len(rows) - int(last.sum())
        if cut:
            yield rows.iloc[:cut].reset_index(drop=True)
        rest = rows.iloc[cut:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def group_pairs(begins: np.ndarray, sides: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the same group, a bounded number at a time.

    ``begins`` has the first row of each group and the number of rows at its
    end.  Rows of a group are sorted by side; where it has both, only rows of different sides pair up.
    """
    ends = np.repeat(begins[1:], np.diff(begins))
    split = np.add.reduceat((sides == 0).astype(np.int64), begins[:-1])
    two = np.repeat((split > 0) & (split < np.diff(begins)), np.diff(begins))
    middle = np.repeat(begins[:-1] + split, np.diff(begins))
    row = np.arange(len(ends))
    partner = np.where(two, np.where(row < middle, middle, ends), row + 1)
    counts = ends - partner
    done = np.cumsum(counts)
    start = 0
    while start < len(row):
        end = max(start + 1, int(np.searchsorted(done, done[start] + PAIRS_AT_ONCE)))
        part = counts[start:end]
        left = np.repeat(row[start:end], part)
        inside = np.arange(len(left)) - np.repeat(np.cumsum(part) - part, part)
        yield left, partner[left] + inside
        start = end


GROUP = ["bucket", "slots"]


def _candidates(batches: Iterator[pd.DataFrame], least: float, percent: int) -> Iterator[pd.DataFrame]:
    """For each member of a group, the later members it has to be compared with on full sets."""
    for rows in whole_groups(batches, GROUP):
        bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)
        bands = np.stack(rows["bands"].to_numpy())
        size, bucket = rows["n_shingles"].to_numpy(), rows["bucket"].to_numpy()
        group = rows[GROUP].to_numpy()
        begins = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]).any(axis=1), True])
        for left, right in group_pairs(begins, rows["side"].to_numpy()):
            near = (100 * np.minimum(size[left], size[right])
                    >= percent * np.maximum(size[left], size[right]))
            left, right = left[near], right[near]
            near = estimated(bits[left], bits[right]) >= least
            left, right = left[near], right[near]
            # The first band in which both agree is the one to compare them in.
            first = (bands[left] == bands[right]).argmax(axis=1)
            near = bands[left, first] == bucket[left]
            left, right = left[near], right[near]
            if not len(left):
                continue
            begin = np.searchsorted(left, members := np.unique(left))
            partners = np.split(right - begins[np.searchsorted(begins, right, "right") - 1], begin[1:])
            taken = np.union1d(members, right)
            lists = dict(zip(members, partners, strict=True))
            yield pd.DataFrame({
                "bucket": rows["bucket"].to_numpy()[taken], "slots": rows["slots"].to_numpy()[taken],
                "part": int(members[0]), "set_key": rows["set_key"].to_numpy()[taken],
                "place": taken - begins[np.searchsorted(begins, taken, "right") - 1],
                "partners": [lists.get(i, np.zeros(0)).astype(np.int32).tobytes() for i in taken]})


def _confirmed(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Links of each group that hold on the full sets: a spanning forest, not all pairs."""
    key = [*GROUP, "part"]
    for rows in whole_groups(batches, key):
        found = []
        group, keys = rows[key].to_numpy(), rows["set_key"].to_numpy()
        begins = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]).any(axis=1), True])
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        size, place = np.array([len(s) for s in sets]), rows["place"].to_numpy()
        partners, tree = rows["partners"].to_numpy(), np.arange(len(sets))
        for begin, end in zip(begins, begins[1:], strict=False):
            for i in range(begin, end):
                others = begin + np.searchsorted(place[begin:end], np.frombuffer(partners[i], np.int32))
                others = others[tree[others] != tree[i]]
                if not len(others):
                    continue
                starts = np.cumsum(size[others]) - size[others]
                theirs = np.concatenate([sets[j] for j in others])
                at = np.minimum(np.searchsorted(sets[i], theirs), size[i] - 1)
                shared = np.add.reduceat((sets[i][at] == theirs).astype(np.int64), starts)
                for j in others[100 * shared >= percent * (size[others] + size[i] - shared)]:
                    if tree[j] != tree[i]:
                        part = tree[begin:end]
                        part[part == tree[j]] = tree[i]
                        found.append((keys[i], keys[j]))
        if found:
            yield pd.DataFrame(found, columns=["src", "dst"])


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch["text"]):
            hashes, begins = shingle_sets(data, offsets, shingle)
            yield pa.RecordBatch.from_arrays(
                [batch["set_key"].slice(first, len(begins) - 1),
                 pa.array([hashes[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary())],
                ["set_key", "shingles"])


def linked_sets(docs: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``src``, ``dst`` between set keys that connect all sets similar enough.

    ``classes`` has one row for each distinct non-empty set.
    """
    spark = docs.sparkSession
    posts = classes.select("set_key", F.explode("bands").alias("bucket"))
    shared = posts.groupBy("bucket").count().where(F.col("count") > 1)
    shared, shared_path = write_scratch(shared, "buckets")
    slots = F.ceil(F.col("count") / CROWD)
    slot = F.pmod(F.xxhash64("set_key"), slots)
    # Each member meets every slot of its bucket, its own included.
    met = (posts.join(small_side(shared), "bucket").withColumn("slot", slot)
           .select("bucket", "set_key", "slot", F.explode(F.sequence(F.lit(0).cast("long"), slots - 1))
                   .alias("other"))
           .select("bucket", "set_key", (F.col("slot") > F.col("other")).cast("int").alias("side"),
                   (F.greatest("slot", "other") * (1 << 31) + F.least("slot", "other")).alias("slots")))
    members = met.join(classes.select("set_key", "n_shingles", "bits", "bands"), "set_key")
    least = percent / 100 - MARGIN
    found = (members.repartition(*GROUP).sortWithinPartitions(*GROUP, "side", "set_key").mapInPandas(
        lambda batches: _candidates(batches, least, percent),
        "bucket long, slots long, part long, set_key binary, place long, partners binary"))
    found, found_path = write_scratch(found, "candidates")
    needed = classes.join(found.select("set_key").distinct(), "set_key", "left_semi").select(
        F.col("least").alias("_doc"), F.col("text_hash").alias("_hash"), "set_key")
    needed, needed_path = write_scratch(needed, "compared")
    # One row of each set, unless whole rows repeat.
    texts = (docs.join(small_side(needed), docs["doc_id"].eqNullSafe(F.col("_doc"))
                       & (F.xxhash64(docs["text"]) == F.col("_hash")))
             .select("set_key", docs["text"].cast("string").alias("text")).dropDuplicates(["set_key"]))
    sets, sets_path = write_scratch(
        texts.mapInArrow(lambda batches: _sets(batches, shingle), "set_key binary, shingles binary"),
        "shingles")
    links = (found.join(sets, "set_key").repartition(*GROUP, "part")
             .sortWithinPartitions(*GROUP, "part", "place")
             .mapInPandas(lambda batches: _confirmed(batches, percent), "src binary, dst binary"))
    links, _ = write_scratch(links.distinct(), "links")
    for path in (shared_path, found_path, needed_path, sets_path):
        remove_scratch(spark, path)
    return links


def near_duplicate_sets(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of ``shingle``-word shingles are similar.

    Two documents are linked if their sets have a Jaccard similarity of at
    least ``percent`` / 100.  Returns ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (smallest doc_id reachable over links) and ``kept``
    (whether that is the document's own id), one row per input row, repeated
    ones included.  Texts without words and null texts are linked with nothing.
    A null doc_id is a component_id only where no other is in reach, and is never
    kept out of a group that has another.  Other columns of ``docs`` play no part.
    """
    spark = docs.sparkSession
    rows, rows_path = write_scratch(signatures(docs, shingle), "signatures")
    some = rows.where(F.col("set_key").isNotNull())
    classes = some.groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")).alias("of"),
        F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"),
        F.first("bands").alias("bands")).select(
        "set_key", F.col("of.doc_id").alias("least"), "of.text_hash", "n_shingles", "bits", "bands")
    classes, classes_path = write_scratch(classes, "sets")
    links = linked_sets(docs, classes, shingle, percent)
    found, _ = write_scratch(connected_components(links), "components")
    grouped = classes.select("set_key", "least").join(found, F.col("set_key") == F.col("node"), "left") \
        .select("set_key", "least", F.coalesce("component", "set_key").alias("component"))
    grouped, grouped_path = write_scratch(grouped, "grouped")
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named, _ = write_scratch(grouped.join(least, "component").select("set_key", "component_id"), "named")
    out = rows.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))
    out, _ = write_scratch(out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))),
                           "near-duplicates")
    for path in (rows_path, classes_path, grouped_path):
        remove_scratch(spark, path)
    return out
