"""Mix documents of many sources to target shares of a word budget.

Every document gets a hash-random key.  Within a source the documents are
taken in key order until the source's word target is met; a target above the
source's size repeats whole epochs first.  Prefix sums of words run in two
levels, over key ranges and inside the one range where a source's cut falls,
so no task ever sees a whole source.  The cut is one key per source, and
picking documents is then a filter on the input, without moving any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import write_scratch

ROWS_PER_RANGE = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_key(docs: DataFrame, seed: int = 0) -> Column:
    """A document's place in the random order: the same in each run, also for repeated rows."""
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def cyclic_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sizes.select("source", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                               place + 1).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5,
                   most_epochs: float = 2.0) -> DataFrame:
    """Word target of each source: ``share`` of all words, dealt by weight.

    ``sizes`` has ``source`` and ``source_size``; ``weights`` has ``source``
    and ``weight``.  No target exceeds ``most_epochs`` times its source's
    size; what is over goes to the other sources by weight, until none is
    above.  If ``share`` is more than all may give, each gives its most.
    """
    rated = (sizes.join(weights.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source")))
             .select("source", "source_size", "weight",
                     (F.col("source_size") * most_epochs).alias("most")))
    rated, _ = write_scratch(rated, "rated")
    budget = share * (rated.agg(F.sum("source_size")).first()[0] or 0)
    level, full = -1.0, F.lit(False)
    while True:
        kept, weight = rated.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                 F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        raised = (budget - (kept or 0.0)) / weight if weight else level
        if raised <= level:
            break
        level = raised
        full = F.col("weight") * level >= F.col("most")
    return rated.select("source", "source_size",
                        F.least("most", F.col("weight") * F.lit(max(level, 0.0))).alias("target"))


def source_cuts(keyed: DataFrame, targets: DataFrame,
                rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Whole epochs and last taken key of each source.

    ``keyed`` has ``source``, ``key`` and ``size``.  After the whole epochs a
    source's documents are taken in key order, the last one if at least half
    of it fits.  Returns the columns of ``targets``, ``epochs`` and
    ``last_key`` (null: none is taken beyond the epochs).
    """
    bits = max(0, (keyed.count() // rows_per_range).bit_length())
    ranged = keyed.groupBy("source", F.shiftright("key", 64 - bits).alias("range") if bits
                           else F.lit(0).cast("long").alias("range"), "key").agg(
        F.sum("size").alias("size"))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))) \
        .otherwise(0).cast("long")
    goals = targets.select("*", epochs.alias("epochs")).select(
        "*", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest"))
    goals, _ = write_scratch(goals, "goals")
    named = goals.select(F.col("source").alias("_source"), "rest")
    same = F.col("source").eqNullSafe(F.col("_source"))
    starts = (ranges.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .join(named, same).where(F.col("start") < F.col("rest")))
    starts, _ = write_scratch(starts.select("_source", F.col("range").alias("_range"), "start",
                                            "size", "rest"), "ranges")
    # Ranges that end below the rest are taken whole; the cut falls in the one that crosses it.
    crossing = starts.where(F.col("start") + F.col("size") >= F.col("rest")).drop("size")
    inside = ranged.join(crossing, same & (F.col("range") == F.col("_range")))
    upto = Window.partitionBy("source").orderBy("key")
    taken = (inside.withColumn("end", F.col("start") + F.sum("size").over(upto))
             .where(F.col("end") - F.col("size") / 2 <= F.col("rest"))
             .groupBy("_source").agg(F.max("key").alias("last_key")))
    # Where not even the first document of the crossing range fits, all earlier ranges are taken.
    edge = crossing.groupBy("_source").agg(F.min("_range").alias("edge"))
    cuts = (goals.join(taken, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
            .join(edge, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))
    below = F.when(F.col("edge") > -(1 << max(bits - 1, 0)),
                   F.call_function("shiftleft", F.col("edge"), F.lit(64 - bits)) - 1) \
        if bits else F.lit(None).cast("long")
    return cuts.select("source", "source_size", "target", "epochs",
                       F.coalesce("last_key", below).alias("last_key"))


def planned_mix(docs: DataFrame, weights: list[float], share: float = 1.5,
                most_epochs: float = 2.0, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and keys, and each source's cut.

    Returns (``doc_id``, ``source``, ``size``, ``key`` per row of ``docs``) and
    the result of ``source_cuts``.  Null texts have size 0, null is a source
    like any other, and rows alike in doc_id and text are taken together.
    """
    keyed = docs.select("doc_id", "source", word_count(docs["text"]).alias("size"),
                        mix_key(docs, seed).alias("key"))
    keyed, _ = write_scratch(keyed, "keyed")
    sizes, _ = write_scratch(keyed.groupBy("source").agg(F.sum("size").alias("source_size")),
                             "sizes")
    targets = source_targets(sizes, cyclic_weights(sizes, weights), share, most_epochs)
    cuts, _ = write_scratch(source_cuts(keyed, targets), "cuts")
    return keyed, cuts


def times_taken(key: Column) -> Column:
    """How often the mix takes a document, beside its source's cut."""
    return F.col("epochs") + F.when(key <= F.col("last_key"), 1).otherwise(0)


def mixed_sizes(docs: DataFrame, weights: list[float], share: float = 1.5,
                most_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes of it."""
    keyed, cuts = planned_mix(docs, weights, share, most_epochs, seed)
    return (keyed.join(cuts.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * times_taken(F.col("key"))).alias("taken")))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5,
                    most_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: whole rows of ``docs``, once for every time they are taken."""
    _, cuts = planned_mix(docs, weights, share, most_epochs, seed)
    picked = docs.select(F.struct("*").alias("_row"), mix_key(docs, seed).alias("_key"),
                         F.col("source").alias("_source"))
    times = F.array_repeat(F.lit(1), times_taken(F.col("_key")).cast("int"))
    return (picked.join(cuts, F.col("_source").eqNullSafe(F.col("source")))
            .select("_row", F.explode(times).alias("_time")).select("_row.*"))
