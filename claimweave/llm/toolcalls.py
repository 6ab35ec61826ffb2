"""Link the tool calls of conversations to their results.

Calls and results meet by conversation and call id. A call may use results
of others (its arguments hold ``{"$ref": "<call id>"}``); calls are put in
levels so that each comes after those it uses. Arguments are checked against
the tool's parameters, and calls are written as canonical JSON: sorted keys,
no white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimweave.llm.common import saved

# Parameter types, and how Spark names the types of JSON values that fit them.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": r"BIGINT|DOUBLE|DECIMAL\(.*", "boolean": "BOOLEAN",
         "array": "ARRAY<.*", "object": "OBJECT<.*"}


def _problem(arguments: Column, tools: dict[str, dict]) -> Column:
    """Why a call's arguments do not fit its tool, or null. References fit every type."""
    parsed = F.try_parse_json(arguments)
    names = F.json_object_keys(arguments)
    result = F.when(parsed.isNull() | names.isNull(), "arguments are not a JSON object").when(
        ~F.coalesce(F.col("name").isin(list(tools)), F.lit(False)), "unknown tool")
    for tool, parameters in tools.items():
        here = F.col("name") == tool
        result = result.when(here & (F.size(F.array_except(names, F.array(*map(F.lit, parameters)))) > 0), "unknown parameter")
        for parameter, rule in parameters.items():
            value = F.schema_of_variant(F.try_variant_get(parsed, f"$.{parameter}", "variant"))
            given = F.array_contains(names, parameter)
            fits = value.rlike(f"^({TYPES[rule['type']]})$") | value.rlike(r"^OBJECT<`?\$ref`?: STRING>$")
            if rule.get("required"):
                result = result.when(here & ~given, f"missing {parameter}")
            result = result.when(here & given & ~F.coalesce(fits, F.lit(False)), f"{parameter} is not of type {rule['type']}")
    return result


def levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for calls that use no other, else one more than the highest used.

    Calls that use each other in a circle, or a call that does not exist,
    have no level and are left out.
    """
    key, used = ["conv_id", "call_id"], F.array_distinct("uses")
    # Calls that use one other form chains. Each round doubles the steps a call looks up its chain, to the call at the top.
    chains = saved(calls.where(F.size(used) == 1).select(*key, used[0].alias("top"), F.lit(1).alias("steps")), "tool-chains")
    longest = chains.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(longest.bit_length()):
        above = chains.select("conv_id", F.col("call_id").alias("top"), F.col("top").alias("higher"), F.col("steps").alias("more"))
        chains = saved(chains.join(above, ["conv_id", "top"], "left").select(
            *key, F.coalesce("higher", "top").alias("top"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "tool-chains")
    # Calls that use several others wait until all of them have a level.
    several = calls.where(F.size(used) > 1).select(*key, F.explode(used).alias("used"))
    uses = saved(several.join(chains.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left").select(
        *key, F.coalesce("top", "used").alias("top"), F.coalesce("steps", F.lit(0)).alias("steps")), "tool-uses")
    needs = uses.groupBy(*key).agg(F.count("*").alias("needed"))
    placed = saved(calls.where(F.size(used) == 0).select(*key, F.lit(0).alias("level")), "tool-levels")
    while True:
        ready = uses.join(placed.withColumnRenamed("call_id", "top"), ["conv_id", "top"]).groupBy(*key).agg(
            F.count("*").alias("met"), (F.max(F.col("level") + F.col("steps")) + 1).alias("level")).join(needs, key)
        new = ready.where("met = needed").select(*key, "level").join(placed, key, "left_anti")
        if new.limit(1).isEmpty():
            break
        placed = saved(placed.unionByName(new), "tool-levels")
    return placed.unionByName(chains.join(placed.withColumnRenamed("call_id", "top"), ["conv_id", "top"]).select(
        *key, (F.col("level") + F.col("steps")).alias("level")))


def link(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row for each call, linked to its result.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON text),
    ``results`` has ``conv_id, turn, call_id, content``. ``tools`` gives for
    each tool its parameters with ``type`` and ``required``. Of calls that
    repeat an id the earliest counts, of results the earliest after the call.
    Calls and results with a null id are left out, results without a call too.
    ``position`` orders the calls of a conversation: level, turn, id. Returned
    are ``conv_id, call_id, turn, level, name, problem, content, message``,
    the message being the canonical JSON of the linked call, null when the
    arguments are no JSON object.
    """
    rest = ["turn", "name", "arguments"]
    first = calls.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct(*rest)).alias("c")).select("conv_id", "call_id", "c.*").withColumn(
        "uses", F.coalesce(F.regexp_extract_all("arguments", F.lit(r'"\$ref"\s*:\s*"([^"]*)"'), 1), F.array().cast("array<string>")))
    first = saved(first, "tool-calls")
    answers = results.select("conv_id", "call_id", F.col("turn").alias("answered"), "content")
    linked = first.join(answers, ["conv_id", "call_id"], "left").groupBy("conv_id", "call_id").agg(
        F.min(F.when(F.col("answered") > F.col("turn"), F.struct("answered", "content"))).alias("answer"))
    found = first.join(linked, ["conv_id", "call_id"]).join(levels(first), ["conv_id", "call_id"], "left")
    parsed = F.when(F.json_object_keys("arguments").isNotNull(), F.to_json(F.try_parse_json("arguments")))
    text = lambda c: F.coalesce(F.to_json(F.to_variant_object(F.array(c))).substr(F.lit(2), F.length(F.to_json(F.to_variant_object(F.array(c)))) - 2), F.lit("null"))
    message = F.concat(F.lit('{"arguments":'), parsed, F.lit(',"id":'), text(F.col("call_id")), F.lit(',"name":'), text(F.col("name")),
                       F.lit(',"result":'), text(F.col("answer.content")), F.lit("}"))
    return found.select("conv_id", "call_id", "turn", "level", "name", _problem(F.col("arguments"), tools).alias("problem"),
                        F.col("answer.content").alias("content"), message.alias("message"))
