"""Toxic text by compression distance.

Two zstandard dictionaries are made, one from toxic and one from ordinary
text.  Each text is cut into windows of a few words, and a window that gets
shorter with the toxic dictionary than with the ordinary one holds wording
typical of toxic text.  A logistic curve fitted on labelled texts weighs the
thresholds: how many windows save how many bytes.

Most of a toxic text is ordinary.  What sets it apart are words, and beginnings of words, that
come back within one text.  They are counted over the labelled texts, and the toxic
dictionary holds those that do so mostly in toxic ones.  Both dictionaries begin with the same
part, trained on ordinary text, and are equally long, so ordinary words take as long with both.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import byte_blocks

LEAST_MATCH = 5
WINDOW_WORDS = 8
SAVINGS = (1, 2, 3, 4)
LETTERS = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SHORTEST, LONGEST = 4, 10
# How telling a word start must be: its log ratio of frequencies times the root of its toxic texts.
TELLING = 8.0
MOST_STARTS = 1_000
# Bounds of the samples: passages of ordinary text, their length, and texts for the curve.
PASSAGES = 2_000
PASSAGE_CHARS = 3_000
CURVE_ROWS = 20_000
ORDINARY_BYTES = 16_000
# A toxic text missed counts as much as this many ordinary ones taken for toxic.
TOXIC_WEIGHT = 3.0
# Follows every window and stands in both dictionaries.  A block that hardly shrinks is stored
# as it is; with this part every block shrinks, so that even one short match shows.
ANCHOR = bytes(range(1, 32))
# A dictionary's last bytes are not searched, so the strings stand in it more than once.
COPIES = 3


def returning_starts(text: str | None) -> set[bytes]:
    """Word beginnings of ``SHORTEST`` to ``LONGEST`` bytes that a text has more than once."""
    counts = Counter(word[:size] for word in LETTERS.findall((text or "").encode().lower())
                     for size in range(SHORTEST, min(len(word), LONGEST) + 1))
    return {start for start, count in counts.items() if count > 1}


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"], strict=True):
            counts[label].update(returning_starts(text))
        for label, found in counts.items():
            yield pd.DataFrame({"start": list(found), "label": label, "texts": list(found.values())})


def telling_starts(labelled: DataFrame) -> list[bytes]:
    """Word beginnings that return mostly in toxic texts, the most telling first."""
    total, toxic = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    sums = (labelled.select("text", "label").mapInPandas(_counted, "start binary, label int, texts long")
            .groupBy("start").agg(F.sum(F.col("texts") * F.col("label")).alias("toxic"),
                                  F.sum("texts").alias("all")).where("toxic > 2"))
    ratio = (F.log((F.col("toxic") + 0.5) / (toxic + 1.0))
             - F.log((F.col("all") - F.col("toxic") + 0.5) / (total - toxic + 1.0)))
    rows = (sums.withColumn("weight", ratio * F.sqrt("toxic")).where(F.col("weight") >= TELLING)
            .orderBy(F.col("weight").desc(), F.length("start").desc(), "start").limit(MOST_STARTS)
            .collect())
    chosen: list[bytes] = []
    for start in (bytes(row["start"]) for row in rows):
        if not any(start.startswith(c) or c.startswith(start) for c in chosen):
            chosen.append(start)
    return chosen


def dictionaries(starts: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary, equally long."""
    try:
        shared = zstandard.train_dictionary(ORDINARY_BYTES, ordinary).as_bytes()
    except zstandard.ZstdError:  # too little text to train on
        shared = b" ".join(ordinary)[:ORDINARY_BYTES]
    own = b"\0".join([b"", *(b" " + start for start in reversed(starts)), b""]) * COPIES
    return shared + ANCHOR + own, shared + ANCHOR + b"\0" * len(own)


class Windows:
    """Measures how many bytes each window of a text saves with the toxic dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            5, strategy=zstandard.STRATEGY_GREEDY, min_match=LEAST_MATCH, hash_log=15, window_log=17,
            write_content_size=0, write_checksum=0, write_dict_id=0)
        self.compressors = [zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=parameters) for d in (ordinary, toxic)]

    def saved(self, block: bytes) -> np.ndarray:
        """Bytes saved by each window of ``WINDOW_WORDS`` words."""
        codes = np.frombuffer(block, np.uint8)
        ends = np.flatnonzero((codes == 32) | ((codes >= 9) & (codes <= 13)))[WINDOW_WORDS - 1::
                                                                              WINDOW_WORDS] + 1
        cuts = np.unique(np.concatenate([[0], ends, [len(block)]]))
        if len(cuts) < 2:
            return np.zeros(0, np.int64)
        lengths = np.diff(cuts) + len(ANCHOR)
        windows = b"".join(part for a, b in zip(cuts, cuts[1:]) for part in (block[a:b], ANCHOR))
        segments = np.stack([np.cumsum(lengths) - lengths, lengths], 1).astype(np.uint64).tobytes()
        usual, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(
            zstandard.BufferWithSegments(windows, segments))), np.int64, len(cuts) - 1)
            for c in self.compressors)
        return usual - toxic

    def profile(self, text: str | None) -> list[float]:
        """For each of ``SAVINGS``: do 1, 2, 3 and 5 windows reach it, how many do, in all and as a share."""
        counts, saved_bytes, windows = np.zeros(len(SAVINGS)), 0.0, 0
        for block in byte_blocks((text or "").encode().lower()):
            saved = self.saved(block)
            counts += [(saved >= s).sum() for s in SAVINGS]
            saved_bytes += saved.sum()
            windows += len(saved)
        sums = np.append(counts, max(0.0, saved_bytes))
        reached = counts[:, None] >= [1, 2, 3, 5]
        return [*reached.ravel().astype(float), *np.log1p(sums), *(sums / max(1, windows)),
                float(np.log1p(windows))]


def fitted_dictionaries(labelled: DataFrame) -> tuple[bytes, bytes]:
    """Dictionaries from ``text`` and ``label`` (1: toxic).

    All given texts are counted.  The ordinary part is trained on ``PASSAGES`` passages of
    ``PASSAGE_CHARS``, chosen by hash.
    """
    begins = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PASSAGE_CHARS))
    passages = (labelled.where(F.col("text").isNotNull() & (F.col("label") == 0))
                .select(F.explode(F.transform(begins, lambda at: F.substring(
                    F.col("text"), at, F.lit(PASSAGE_CHARS)))).alias("passage")).distinct()
                .orderBy(F.xxhash64("passage")).limit(PASSAGES).collect())
    return dictionaries(telling_starts(labelled), [r[0].encode().lower() for r in passages])


def profile(text: Column, toxic: bytes, ordinary: bytes) -> Column:
    """The window profile of a text as a column."""
    made: list[Windows] = []

    @F.pandas_udf("array<double>")
    def profiles(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(Windows(toxic, ordinary))
        return pd.Series([made[0].profile(t) for t in texts], dtype=object)

    return profiles(text)


def fitted_curve(labelled: DataFrame) -> Callable[[Column], Column]:
    """Makes a score column of a profile column, fitted to ``label`` and ``profile``.

    Labels of one kind only give their smoothed share as a constant score.
    """
    sample = labelled.select("label", "profile").cache()
    ones, count = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    if ones in (0, count):
        return lambda profile: F.lit((ones + 0.5) / (count + 1.0))
    curve = LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-4, maxIter=100).fit(
        sample.select("label", F.when(F.col("label") == 1, TOXIC_WEIGHT).otherwise(1.0).alias("weight"),
                      array_to_vector("profile").alias("features")))
    sample.unpersist()
    weights = [float(w) for w in curve.coefficients]

    def score(profile: Column) -> Column:
        total = sum((F.lit(w) * profile[i] for i, w in enumerate(weights)), F.lit(curve.intercept))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

    return score
