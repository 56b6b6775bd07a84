"""What JSON fields messages carry, whatever their senders put in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.sources.messages import JSON_OPTIONS, end_mark, marked_json


def json_kind(value: Column) -> Column:
    """JSON type of a variant: string, number, boolean, object, array or null."""
    found = F.schema_of_variant(value)
    return (F.when(value.isNull() | (found == "VOID"), "null")
            .when(found == "STRING", "string").when(found == "BOOLEAN", "boolean")
            .when(found.startswith("OBJECT"), "object").when(found.startswith("ARRAY"), "array")
            .otherwise("number"))


def field_profile(messages: DataFrame, known: Sequence[str]) -> DataFrame:
    """Messages per top-level field and kind of its value, with first and last message time.

    Counts the messages whose value is one JSON object.  A field of ``known``
    that an object lacks counts as ``absent``; of a repeated name the last
    value counts.  Messages are first counted by their whole set of fields and
    kinds, of which there are few, and only those sets are taken apart.
    """
    elements = F.from_json(marked_json(end_mark()), "array<map<string,variant>>", JSON_OPTIONS)
    # The generator keeps the parse below everything that reads its result.
    parsed = messages.select("timestamp", end_mark().alias("mark"),
                             F.explode(F.array(elements)).alias("elements"))
    end = F.variant_get(F.get("elements", F.lit(1))[schemas.END_FIELD], "$", "string")
    objects = (parsed.where((F.size("elements") == 2) & (end == F.col("mark")))
               .select("timestamp", F.get("elements", F.lit(0)).alias("object"))
               .where(F.col("object").isNotNull())
               .select("timestamp", F.map_entries("object").alias("entries"),
                       F.map_keys("object").alias("names")))
    last = F.filter("entries", lambda entry, i: ~F.array_contains(
        F.slice("names", i + 2, F.size("names")), entry["key"]))
    present = F.transform(last, lambda entry: F.struct(
        entry["key"].alias("field"), json_kind(entry["value"]).alias("kind")))
    lacking = F.array_except(F.array(*[F.lit(name) for name in known]), F.col("names"))
    absent = F.transform(lacking, lambda name: F.struct(
        name.alias("field"), F.lit("absent").alias("kind")))
    shapes = (objects.groupBy(F.concat(present, absent).alias("fields"))
              .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
                   F.max("timestamp").alias("last_seen")))
    return (shapes.select(F.inline("fields"), "messages", "first_seen", "last_seen")
            .groupBy("field", "kind")
            .agg(F.col("field").isin(*known).alias("known"),
                 F.sum("messages").cast("bigint").alias("messages"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
