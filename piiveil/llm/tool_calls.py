"""Link the tool calls of conversations to their results.

Calls and results meet in a join on the call's identifier. Calls are put in an order
in which each one follows the call it builds on, arguments are checked against the
schemas of the tools, and every call becomes one line of canonical JSON. All of it
is made of built-in expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piiveil.llm.groups import stored
from piiveil.llm.mixing import running_total

TURNS_SORTED_AT_ONCE = 1000

#: JSON types by the names that schemas use, as patterns of Spark's variant types.
JSON_TYPES = {"string": "STRING", "boolean": "BOOLEAN", "integer": "BIGINT",
              "number": "(BIGINT|DOUBLE|DECIMAL.*)", "object": "OBJECT.*", "array": "ARRAY.*"}


def _depths(calls: DataFrame) -> DataFrame:
    """Add ``depth``: how many calls each one builds on in a row, or NULL for calls
    that build on themselves. Each round doubles the distance covered, so the number
    of rounds is the logarithm of the longest row."""
    here = calls.select("conv_id", "call_id", F.col("after").alias("next"),
                        F.when(F.col("after").isNull(), 0).otherwise(1).alias("depth")).checkpoint()
    left, before = here.where("next is not null").count(), None
    while left and left != before:
        ahead = here.select("conv_id", F.col("call_id").alias("next"), F.col("next").alias("_next"),
                            F.col("depth").alias("_depth"))
        here = here.join(ahead, ["conv_id", "next"], "left").select(
            "conv_id", "call_id", F.col("_next").alias("next"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")).checkpoint()
        left, before = here.where("next is not null").count(), left
    return calls.join(here.select("conv_id", "call_id", F.when(F.col("next").isNull(), F.col("depth")).alias("depth")),
                      ["conv_id", "call_id"])


def _argument_errors(arguments: Column, schema: Column) -> Column:
    """What is wrong with the arguments of a call, in order of their names."""
    known = F.map_keys(schema)
    given = F.map_keys(arguments)
    kind = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
    missing = F.filter(known, lambda k: schema[k]["required"] & ~F.array_contains(given, k))
    unknown = F.filter(given, lambda k: ~F.array_contains(known, k))
    wrong = F.filter(F.array_intersect(given, known), lambda k: ~F.regexp_like(
        F.schema_of_variant(arguments[k]), F.concat(F.lit("^"), F.coalesce(kind[schema[k]["type"]], F.lit("")), F.lit("$"))))
    named = lambda what, names: F.transform(names, lambda k: F.concat(F.lit(what + " "), k))
    return F.when(schema.isNull(), F.array(F.lit("unknown tool"))).when(
        arguments.isNull(), F.array(F.lit("arguments are not a JSON object"))).otherwise(F.array_sort(F.concat(
            named("missing", missing), named("unknown", unknown), named("wrong type", wrong))))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link, order, check and serialise all tool calls.

    ``messages``: ``conv_id``, ``turn``, ``text``, ``calls`` (array of ``id``,
    ``name``, ``arguments`` as JSON text and ``after``, the id of the call it builds
    on, or NULL) and ``result_of`` (id of the call that this message answers).
    ``tools``: ``name``, ``argument``, ``type`` and ``required``, one row per argument;
    a tool without arguments has one row whose ``argument`` is NULL.

    Returns one row per call, and one per result that answers no call: ``conv_id``,
    ``call_id``, ``turn``, ``result_turn``, ``step`` (from 0, order in the
    conversation), ``errors`` and ``json``. The first call and the first result of an
    id are linked; later ones with that id are rows of their own with an error and
    no ``step``, as are calls without an id. A call that builds on a later, missing
    or circular one says so in ``errors``; without a JSON object as arguments,
    ``json`` has null there. NULL conversations are left out.
    """
    named = messages.where("conv_id is not null")
    calls = stored(named.select("conv_id", "turn", F.posexplode("calls").alias("place", "call")).select(
        "conv_id", "turn", "place", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"),
        F.col("call.arguments").alias("arguments"), F.col("call.after").alias("after")).withColumn(
        "row", F.monotonically_increasing_id()))
    results = named.where("result_of is not null").select(
        "conv_id", F.col("result_of").alias("call_id"), F.col("turn").alias("result_turn"), F.col("text").alias("result"),
        F.monotonically_increasing_id().alias("result_row"))
    results = stored(results)
    first = calls.where("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "place", "row"))["row"].alias("row"))
    first_result = results.groupBy("conv_id", "call_id").agg(
        F.min(F.struct("result_turn", "result_row"))["result_row"].alias("result_row"))

    own = calls.join(first.select("row"), "row")
    known = own.select("conv_id", F.col("call_id").alias("after"), F.col("turn").alias("_turn"), F.col("place").alias("_place"))
    based = own.join(known, ["conv_id", "after"], "left").withColumn("loose", F.when(
        F.col("after").isNotNull() & F.col("_turn").isNull(), "builds on an unknown call").when(
        F.struct("_turn", "_place") >= F.struct("turn", "place"), "builds on a later call")).withColumn(
        "after", F.when(F.col("_turn").isNotNull(), F.col("after"))).drop("_turn", "_place")
    deep = _depths(stored(based))
    steps = running_total(
        deep.where("depth is not null").select("row", "conv_id", "depth", "turn", "place", F.lit(1).alias("one")).withColumn(
            "part", F.struct("depth", F.floor(F.col("turn") / TURNS_SORTED_AT_ONCE).alias("turns"))),
        "conv_id", "part", ["depth", "turn", "place", "row"], "one", "step").select("row", "step")

    answered = results.join(first_result.select("result_row"), "result_row").drop("result_row")
    linked = deep.join(steps, "row", "left").join(answered, ["conv_id", "call_id"], "full").withColumn(
        "fault", F.when(F.col("row").isNull(), "answers no call").when(F.col("depth").isNull(), "builds on itself")
        .otherwise(F.col("loose")))
    again = calls.join(first.select("row"), "row", "left_anti").withColumn(
        "fault", F.when(F.col("call_id").isNull(), "call without an id").otherwise("repeated call id"))
    again_result = results.join(first_result.select("result_row"), "result_row", "left_anti").withColumn(
        "fault", F.lit("repeated result"))
    rows = linked.drop("depth", "loose", "after").unionByName(again.drop("after"), True).unionByName(
        again_result.drop("result_row"), True)

    schemas = tools.groupBy("name").agg(F.map_from_entries(F.collect_set(F.when(
        F.col("argument").isNotNull(), F.struct("argument", F.struct("type", "required"))))).alias("schema"))
    parsed = rows.join(schemas, "name", "left").withColumn("parsed", F.try_parse_json("arguments")).withColumn(
        "given", F.try_variant_get("parsed", "$", "map<string,variant>"))
    checked = F.when(F.col("row").isNull(), F.array().cast("array<string>")).otherwise(
        _argument_errors(F.col("given"), F.col("schema")))
    return parsed.select(
        "conv_id", "call_id", "turn", "result_turn", "step",
        F.array_compact(F.concat(F.array("fault"), checked)).alias("errors"),
        F.to_json(F.struct(F.when(F.col("given").isNotNull(), F.col("parsed")).alias("arguments"),
                           F.col("call_id").alias("id"), "name", "result"), {"ignoreNullFields": "false"}).alias("json"))
