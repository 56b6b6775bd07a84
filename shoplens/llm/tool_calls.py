"""Link the tool calls of conversations to their results, check them and write them as JSON.

An assistant calls a tool with an identifier and JSON arguments; the tool's
result comes back under the same identifier, possibly out of order.  Calls and
results meet in a hash join.  An argument ``"$id"`` stands for the result of
another call of the conversation, so calls are levelled such that every call
comes after those it uses.  Without such a call it is a string like any other.  Arguments are checked against the tools' parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import remove_scratch, write_scratch

KEY = ["conv_id", "call_id"]
# A string, not a key, that may name a call.
REFERENCE = r'"\$([^"\\]+)"(?!\s*:)'


def json_type(value: Column) -> Column:
    """JSON type name of a variant value."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null").when(kind == "BIGINT", "integer").otherwise("number"))


def call_levels(calls: DataFrame) -> DataFrame:
    """``level`` of every call that uses other calls, and the ids it ``uses``.

    ``calls``: ``_row`` (a number of its own), conv_id, call_id (null for a call
    that others cannot use) and arguments.  A level is one above the highest
    used.  A call that uses itself, directly or through others, or that uses
    such a call, has a null level.  Calls that use no known call have no row.
    """
    spark, node = calls.sparkSession, ["_row", *KEY]
    used = calls.select(*node, F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(REFERENCE)))).alias("used_id"))
    known = calls.select("conv_id", F.col("call_id").alias("used_id")).distinct()
    uses, uses_path = write_scratch(used.join(known, ["conv_id", "used_id"], "left_semi"), "uses")
    # Each step keeps the calls that use a call of the step before; a call's level is its last step.
    steps, size, cyclic = [], uses.count(), None
    above, path = write_scratch(uses.select(*node).distinct(), "levels")
    while (size := above.count()) and cyclic is None:
        steps.append((above, path))
        following = (uses.join(above.select("conv_id", F.col("call_id").alias("used_id")),
                               ["conv_id", "used_id"], "left_semi").select(*node).distinct())
        above, path = write_scratch(following, "levels")
        if above.count() == size:
            cyclic = above
    levels = uses.groupBy("_row").agg(F.collect_list("used_id").alias("uses"))
    reached = spark.createDataFrame([], "_row long")
    for step, _ in steps:
        reached = reached.union(step.select("_row"))
    levels = levels.join(reached.groupBy("_row").agg(F.count(F.lit(1)).cast("int").alias("level")),
                         "_row")
    if cyclic is not None:
        stuck = cyclic.select("_row", F.lit(True).alias("_stuck"))
        levels = levels.join(stuck, "_row", "left").select(
            "_row", "uses", F.when(F.col("_stuck").isNull(), F.col("level")).alias("level"))
    levels, _ = write_scratch(levels, "call-levels")
    for old in [uses_path, path, *(p for _, p in steps)]:
        remove_scratch(spark, old)
    return levels


def with_faults(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """All ``rows`` with a number ``_row`` and, if they cannot be linked, the reason as ``_fault``.

    Of the rows with one identifier the first by ``columns`` can be linked.
    """
    numbered, path = write_scratch(rows.select(
        *KEY, *columns, F.monotonically_increasing_id().alias("_row")), name)
    missing = F.col("conv_id").isNull() | F.col("call_id").isNull()
    first = (numbered.where(~missing).groupBy(*KEY)
             .agg(F.min(F.struct(*columns, "_row")).alias("_first"))
             .select(F.col("_first._row").alias("_row"), F.lit(True).alias("_linked")))
    marked, _ = write_scratch(numbered.join(first, "_row", "left").withColumn(
        "_fault", F.when(missing, "no identifier")
        .when(F.col("_linked").isNull(), "repeated identifier")).drop("_linked"), name)
    remove_scratch(rows.sparkSession, path)
    return marked


def argument_errors(arguments: Column, types: Column, required: Column, uses: Column) -> Column:
    """Sorted list of what is wrong with a call's arguments, given as a map of variants.

    Arguments that stand for the result of a call in ``uses`` can have any type.
    """
    references = F.transform(uses, lambda used: F.concat(F.lit("$"), used))
    keys = F.map_keys(arguments)
    missing = F.transform(F.array_except(required, keys), lambda k: F.concat(F.lit("missing "), k))
    extra = F.transform(F.array_except(keys, F.map_keys(types)),
                        lambda k: F.concat(F.lit("unknown "), k))
    wrong = F.filter(F.array_intersect(keys, F.map_keys(types)), lambda k: ~(
        (json_type(arguments[k]) == types[k])
        | ((types[k] == "number") & (json_type(arguments[k]) == "integer"))
        | F.array_contains(references, F.coalesce(arguments[k].cast("string"), F.lit("")))))
    return F.array_sort(F.concat(missing, extra, F.transform(
        wrong, lambda k: F.concat(F.lit("type of "), k))))


def linked_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """Every tool call with its result, place in the order, errors and canonical JSON.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text).
    ``results``: conv_id, turn, call_id, content.  ``parameters``: name,
    parameter, type (a JSON type), required.

    Returns conv_id, call_id, level, turn, name, errors and message.  Within a
    conversation (level, turn, call_id) is an order in which every call comes
    after those it uses; calls in a cycle have a null level.  A result without a
    call has a row with the error ``no call``.  ``message`` is a JSON object
    without spaces and with sorted keys at every depth; it is null where the
    arguments are no JSON object.

    Of calls with the same identifier, or of results, the earliest is linked.
    The others link to nothing and have rows of their own with the error
    ``repeated identifier``, and those with a null conv_id or call_id have
    ``no identifier``.
    """
    asked = with_faults(calls, "calls", "turn", "name", "arguments")
    answers = with_faults(results, "results", "turn", "content")
    usable = F.when(F.col("_fault").isNull(), F.col("call_id"))
    levels = call_levels(asked.select("_row", "conv_id", usable.alias("call_id"), "arguments"))
    asked = asked.withColumn("_call", F.lit(True)).join(levels, "_row", "left").drop("_row")
    answered = answers.where(F.col("_fault").isNull()).select(
        *KEY, F.col("turn").alias("_answered"), "content", F.lit(True).alias("_result"))
    tools = parameters.groupBy(F.col("name").alias("_tool")).agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", "type"))).alias("_types"),
        F.collect_list(F.when(F.col("required"), F.col("parameter"))).alias("_required"))
    tools, _ = write_scratch(tools, "tools")
    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    linked = (asked.where(F.col("_fault").isNull())
              .join(answered.hint("shuffle_hash"), KEY, "full")
              .withColumn("turn", F.coalesce("turn", "_answered"))
              .unionByName(asked.where(F.col("_fault").isNotNull()), allowMissingColumns=True)
              .unionByName(answers.where(F.col("_fault").isNotNull()).drop("_row"),
                           allowMissingColumns=True)
              .join(tools, F.col("name") == F.col("_tool"), "left")
              .withColumn("_json", F.when(is_object, parsed)))
    given, fault = F.col("_json").cast("map<string,variant>"), F.col("_fault")
    uses = F.coalesce("uses", F.array().cast("array<string>"))
    errors = (F.when(F.col("_call").isNull(), F.array(F.coalesce(fault, F.lit("no call"))))
              .otherwise(F.array_compact(F.concat(
                  F.array(F.coalesce(fault, F.when(F.col("_result").isNull(), F.lit("no result"))),
                          F.when(F.col("_tool").isNull(), F.lit("unknown tool")),
                          F.when(F.col("_json").isNull(), F.lit("no JSON object"))),
                  F.coalesce(argument_errors(given, F.col("_types"), F.col("_required"), uses),
                             F.array().cast("array<string>"))))))
    message = F.to_json(F.struct(F.col("_json").alias("arguments"), F.col("call_id").alias("id"),
                                 F.col("name"), F.col("content").alias("result")),
                        {"ignoreNullFields": "false"})
    return linked.select(
        *KEY, F.when(F.col("uses").isNotNull(), F.col("level")).otherwise(0).alias("level"),
        "turn", "name", errors.alias("errors"),
        F.when(F.col("_json").isNotNull(), message).alias("message"))
