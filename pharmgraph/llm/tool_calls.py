"""Tool calls of chats linked with their results, checked and written as canonical JSON.

A call may use results of earlier calls: an argument ``"$ID"`` stands for the
result of call ``ID``.  Calls are ordered so that each comes after those that it
uses; calls that wait for each other have no place in the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmgraph.llm.staging import stored

_CALL = ["conv_id", "call_id"]


def _steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step``: 0 for calls that use no other, else one more than the latest used.

    Used calls that aren't in the conversation don't count.  Calls in a circle,
    and those that use them, are left out.
    """
    uses = calls.select(*_CALL, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$([^"\\]+)"')))).alias("used"))
    known = calls.select("conv_id", F.col("call_id").alias("used"))
    uses = stored(uses.join(known, ["conv_id", "used"], "left_semi"), "uses")
    waiting = uses.groupBy(*_CALL).agg(F.count("*").alias("needed"))
    done = stored(calls.select(*_CALL).join(waiting, _CALL, "left_anti").withColumn("step", F.lit(0)), "steps")
    step, placed = 0, done
    while not placed.isEmpty():
        step += 1
        ready = (
            uses.join(done.select("conv_id", F.col("call_id").alias("used"), "step"), ["conv_id", "used"])
            .groupBy(*_CALL)
            .agg(F.count("*").alias("met"), F.max("step").alias("latest"))
            .join(waiting, _CALL)
            .where((F.col("met") == F.col("needed")) & (F.col("latest") == step - 1))
        )
        placed = stored(ready.select(*_CALL, F.lit(step).alias("step")), "steps")
        done = done.union(placed)
    return done


def link_tool_calls(messages: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call and per result without a call.

    ``messages`` has ``conv_id, turn, text``, ``tool_calls`` (an array of ``id, name,
    arguments``, the last as JSON text) and ``tool_call_id`` for results.
    ``parameters`` has a row for each parameter of each tool: ``tool, parameter, type,
    required``, the type as ``STRING``, ``BIGINT``, ``DOUBLE``, ``BOOLEAN``, ``ARRAY`` or
    ``OBJECT``.

    Returns ``conv_id, call_id, turn, result_turn, step, problems, json``.  Order by
    ``conv_id, step, turn, call_id`` to have calls after those that they use.
    ``json`` is the call with its result: keys sorted at every level, no white
    space, null parts left out.  ``problems`` lists, sorted, what is wrong:
    ``bad arguments`` (no JSON object), ``circular``, ``missing: P``, ``no call``,
    ``no result``, ``unknown tool``, ``unknown: P``, ``wrong type: P``.  Of repeated
    calls or results of one identifier the first turn counts, then the smallest
    text; rows without conversation or identifier are left out.
    """
    calls = (
        messages.select("conv_id", "turn", F.inline("tool_calls"))
        .where("conv_id is not null and id is not null")
        .groupBy("conv_id", F.col("id").alias("call_id"))
        .agg(F.min(F.struct("turn", "name", "arguments")).alias("call"))
        .select(*_CALL, "call.*")
    )
    calls = stored(calls, "calls")
    results = (
        messages.where("conv_id is not null and tool_call_id is not null")
        .groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
        .agg(F.min(F.struct("turn", "text")).alias("result"))
        .select(*_CALL, F.col("result.turn").alias("result_turn"), F.col("result.text").alias("result"))
    )
    tools = parameters.groupBy("tool").agg(
        F.map_from_entries(F.collect_set(F.struct("parameter", F.struct("type", "required")))).alias("declared")
    )

    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    given = F.when(is_object, F.try_variant_get(parsed, "$", "map<string,variant>"))
    kinds = F.transform_values(given, lambda _, v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0))
    calls = (
        calls.join(_steps(calls), _CALL, "left")
        .join(tools, calls["name"] == tools["tool"], "left")
        .withColumns({"kinds": kinds, "parsed": parsed})
    )
    linked = calls.join(results, _CALL, "full").withColumn("called", F.col("turn").isNotNull() | F.col("name").isNotNull())

    def each(names, wrong, what):
        return F.transform(F.filter(names, wrong), lambda p: F.concat(F.lit(f"{what}: "), p))

    def if_(condition, what):
        return F.when(condition, F.array(F.lit(what)))

    declared, kinds = F.col("declared"), F.col("kinds")
    numeric = F.array(F.lit("BIGINT"), F.lit("DECIMAL"), F.lit("DOUBLE"))
    none = F.array().cast("array<string>")
    found = [
        if_(~F.col("called"), "no call"),
        if_(F.col("called") & F.col("result_turn").isNull(), "no result"),
        if_(F.col("called") & F.col("step").isNull(), "circular"),
        if_(F.col("called") & kinds.isNull(), "bad arguments"),
        if_(F.col("called") & declared.isNull(), "unknown tool"),
        each(F.map_keys(declared), lambda p: declared[p]["required"] & ~F.map_contains_key(kinds, p), "missing"),
        F.when(declared.isNotNull(), each(F.map_keys(kinds), lambda p: ~F.map_contains_key(declared, p), "unknown")),
        each(
            F.map_keys(kinds),
            lambda p: (kinds[p] != declared[p]["type"])
            & ~((declared[p]["type"] == "DOUBLE") & F.array_contains(numeric, kinds[p])),
            "wrong type",
        ),
    ]
    problems = F.array_sort(F.concat(*(F.coalesce(p, none) for p in found)))
    plain = F.struct(F.col("call_id").alias("id"), "name", "result")
    whole = F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result")
    return linked.select(
        *_CALL,
        "turn",
        "result_turn",
        "step",
        problems.alias("problems"),
        F.when(F.col("parsed").isNull(), F.to_json(plain)).otherwise(F.to_json(whole)).alias("json"),
    )
