"""Linking the tool calls of conversations with their results.

Calls and results meet by conversation and identifier, the arguments are checked
against the tool's schema, calls are put after those whose results they use, and
each linked call is written as canonical JSON: no spaces, keys in order. The JSON
tells what is wrong with a call, and each call's place tells where it is put.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sequence import sequence_context
from .tables import saved

CALL = ["conv_id", "call_id"]
# Turns of one identifier that are put in order at once.
_TURNS = 1024
# An argument {"$result": "<call_id>"} stands for the result of another call.
REFERENCE = r'"\$result":"([^"]*)"'
# JSON types by the names that schemas use, as patterns of Spark's variant types.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "object": "OBJECT.*",
    "array": "ARRAY.*",
}


def _problems(arguments: Column, schema: Column) -> Column:
    """What is wrong with ``arguments`` (map of variants) under ``schema``, an array of fields."""
    kind = lambda field: F.schema_of_variant(F.element_at(arguments, field["field"]))
    pattern = lambda field: F.element_at(F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair)), field["type"])
    given = lambda field: F.map_contains_key(arguments, field["field"])
    right = lambda field: F.regexp(kind(field), F.concat(F.lit("^("), pattern(field), F.lit(")$"))) | kind(field).startswith("OBJECT<$result:") | kind(field).startswith("OBJECT<`$result`:")
    named = lambda what, fields: F.transform(fields, lambda x: F.concat(F.lit(what), x))
    names = lambda fields: F.transform(fields, lambda field: field["field"])
    return F.concat(
        named("missing ", names(F.filter(schema, lambda f: f["required"] & ~given(f)))),
        named("wrong type of ", names(F.filter(schema, lambda f: given(f) & ~F.coalesce(right(f), F.lit(False))))),
        named("unknown ", F.array_sort(F.array_except(F.map_keys(arguments), names(schema)))),
    )


def call_levels(needs: DataFrame) -> DataFrame:
    """How many calls must come before each of ``needs`` (conv_id, call_id, needed_id), in a row.

    Returns conv_id, call_id and level from 1, null for calls that wait for a
    circle. Each round drops the needs that wait for nothing more, so there are as
    many rounds as the longest chain of calls has links.
    """
    left = saved(needs.distinct(), "call-needs")
    levels, waiting = [], left.count()
    while waiting:
        blocked = left.select(*CALL).distinct()
        levels.append(blocked.withColumn("level", F.lit(len(levels) + 1)))
        left = saved(
            left.join(blocked.withColumnRenamed("call_id", "needed_id"), ["conv_id", "needed_id"], "left_semi")
            .select(*CALL, "needed_id"),
            "call-needs",
        )
        before, waiting = waiting, left.count()
        if waiting == before:
            levels.append(left.select(*CALL).distinct().withColumn("level", F.lit(None).cast("int")))
            break
    if not levels:
        return left.select(*CALL, F.lit(1).alias("level"))
    found = reduce(DataFrame.unionByName, levels).groupBy(*CALL)
    return found.agg(F.when(F.count("level") == F.count("*"), F.max("level")).alias("level"))


def _numbered(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows with both ids, and ``nth``, their place by turn among those with the same ids."""
    order = F.struct("turn", *columns)
    known = rows.where("conv_id is not null and call_id is not null").select(*CALL, "turn", *columns, order.alias("order"))
    turns = F.coalesce(F.floor(F.col("turn") / _TURNS), F.lit(-(1 << 60)))
    return sequence_context(known, CALL, "order", bucket=turns, position_col="nth").drop("order")


def _placed(calls: DataFrame, levels: DataFrame) -> DataFrame:
    """The place of each of ``calls`` in its conversation: by level, then by turn, circles last."""
    last = F.lit(1 << 30)
    level = F.when(F.col("waits"), F.coalesce("level", last)).otherwise(0)
    turns = F.coalesce(F.floor(F.col("turn") / _TURNS), F.lit(-(1 << 60)))
    ordered = calls.select(*CALL, "nth", "turn").join(levels, CALL, "left").select(
        *CALL, "nth", F.struct(level.alias("level"), "turn", "call_id", "nth").alias("order"),
        F.struct(level.alias("level"), turns.alias("turns")).alias("turns"),
    )
    places = sequence_context(ordered, ["conv_id"], "order", bucket=F.col("turns"), position_col="place")
    return places.select(*CALL, "nth", "place")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every call of ``calls`` with its result, and every result without a call.

    ``calls`` has conv_id, call_id, turn, tool and arguments (JSON text);
    ``results`` has conv_id, call_id, turn and result (text); ``schemas`` has tool,
    field, type and required, a few rows for each tool.

    Returns conv_id, call_id, nth, turn, tool, level, place, problems (empty if all is well)
    and linked, the canonical JSON, which holds the problems too. If calls or results repeat
    an identifier, the nth call by turn goes with the nth result, and ``problems`` marks all
    but the first. ``place`` counts the calls of a conversation from 1, each after those it
    needs and otherwise by turn; results without a call have none. Level is above 0 only in
    conversations where a call needs one of the same or a later turn, and null for calls
    that wait for each other; these come last. Arguments that are no valid JSON stay as text. Rows with a
    null conv_id or call_id are left out; without calls and results there are no rows.
    """
    fields = schemas.groupBy("tool").agg(F.array_sort(F.collect_set(F.struct("field", "type", "required"))).alias("schema"))
    parsed = saved(
        _numbered(calls, "tool", "arguments").withColumn("json", F.try_parse_json("arguments")), "tool-calls"
    )
    needed_ids = F.regexp_extract_all(F.to_json("json"), F.lit(REFERENCE), 1)
    needs = parsed.select(*CALL, "turn", F.explode(needed_ids).alias("needed_id"))
    firsts = parsed.groupBy("conv_id", F.col("call_id").alias("needed_id")).agg(F.min("turn").alias("first_turn"))
    needs = saved(needs.join(firsts.withColumn("exists", F.lit(True)), ["conv_id", "needed_id"], "left"), "tool-needs")
    lost = needs.where("exists is null").groupBy(*CALL).agg(F.min("needed_id").alias("lost"))
    # Where calls only need those of earlier turns, the turns are an order already.
    tangled = needs.where("exists and not coalesce(first_turn < turn, false)").select("conv_id").distinct()
    levels = call_levels(needs.where("exists").join(tangled, "conv_id", "left_semi").select(*CALL, "needed_id"))
    levels = levels.withColumn("waits", F.lit(True))
    is_object = F.coalesce(F.schema_of_variant("json").startswith("OBJECT"), F.lit(False))
    arguments = F.when(is_object, F.col("json").cast("map<string,variant>"))
    problem = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    answers = _numbered(results, "result").withColumnRenamed("turn", "result_turn").withColumn("is_result", F.lit(True))
    joined = (
        parsed.withColumn("map", arguments)
        .withColumn("is_call", F.lit(True))
        .join(fields, "tool", "left")
        .join(levels, CALL, "left")
        .join(_placed(parsed, levels), [*CALL, "nth"], "left")
        .join(lost, CALL, "left")
        .join(answers, [*CALL, "nth"], "full")
    )
    is_call, is_result = F.col("is_call").isNotNull(), F.col("is_result").isNotNull()
    repeated = F.col("nth") > 1
    checked = joined.select(
        *CALL,
        "nth",
        F.coalesce("turn", "result_turn").alias("turn"),
        "tool",
        F.when(F.col("waits"), F.col("level")).when(is_call, 0).alias("level"),
        "place",
        F.concat(
            problem(~is_call & ~repeated, "no call"),
            problem(~is_result, "no result"),
            problem(is_call & repeated, "repeated call"),
            problem(is_result & repeated, "repeated result"),
            problem(F.col("result_turn") < F.col("turn"), "result before call"),
            problem(F.col("waits") & F.col("level").isNull(), "circular"),
            problem(F.col("lost").isNotNull(), "needs an unknown call"),
            problem(is_call & F.col("schema").isNull(), "unknown tool"),
            problem(is_call & F.col("map").isNull(), "arguments are no object"),
            F.coalesce(_problems(F.col("map"), F.col("schema")), F.array().cast("array<string>")),
        ).alias("problems"),
        F.coalesce("json", F.col("arguments").cast("variant")).alias("json"),
        "result",
    )
    linked = F.to_json(F.struct(
        F.col("json").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"),
        F.when(F.size("problems") > 0, F.col("problems")).alias("problems"), "result",
    ))
    return checked.withColumn("linked", linked).drop("json", "result")
