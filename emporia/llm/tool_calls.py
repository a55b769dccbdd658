"""Tool calls of conversations, linked to their results and put in order.

Calls and results are hash-joined by conversation and identifier.  A call may
use the result of an earlier call (``after``); its depth in that chain is its
topological rank, so sorting by (conv_id, depth, turn) runs every call after
what it needs.  Arguments are checked against the schema of their tool and
written as canonical JSON.  Only DataFrame functions run on the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.scratch import saved

# JSON types of parameters, as prefixes of the names Spark gives to values.
TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}

KEY = ["conv_id", "call_id"]


def depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth) of calls (conv_id, call_id, after).

    Depth counts the calls to wait for.  Each round doubles the distance that
    ``after`` reaches back, so a chain takes the logarithm of its length.
    Calls that wait for themselves through others have a null depth; a missing
    call is not waited for.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("found"))
    chain = calls.join(known, ["conv_id", "after"], "left").select(
        *KEY, F.when(F.col("found"), F.col("after")).alias("after"), F.when(F.col("found"), 1).otherwise(0).cast("long").alias("depth")
    )
    chain = saved(chain, "call-chains")
    total = chain.count()
    reach = 1
    while reach <= total and not chain.where("after is not null").isEmpty():
        back = chain.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("next"), F.col("depth").alias("more"))
        chain = saved(
            chain.join(back, ["conv_id", "after"], "left").select(
                *KEY, F.col("next").alias("after"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ),
            "call-chains",
        )
        reach *= 2
    return chain.select(*KEY, F.when(F.col("after").isNull(), F.col("depth")).alias("depth"))


def well_typed(parameters: dict[str, tuple[str, bool]]) -> Callable[[Column], Column]:
    """Test of one argument (key, value): a known parameter of the right type."""

    def test(entry: Column) -> Column:
        kind = F.schema_of_variant(entry["value"])
        allowed = F.lit(False)
        for parameter, (type_name, _) in parameters.items():
            for prefix in TYPES[type_name]:
                allowed = allowed | ((entry["key"] == parameter) & kind.startswith(prefix))
        return allowed

    return test


def fits_schema(name: Column, arguments: Column, tools: dict[str, dict[str, tuple[str, bool]]]) -> Column:
    """Whether parsed ``arguments`` have all required parameters of the tool,
    none that it lacks, and values of the stated types."""
    given = F.map_entries(arguments.try_cast("map<string,variant>"))
    verdict = F.lit(False)
    for tool, parameters in tools.items():
        required = [p for p, (_, needed) in parameters.items() if needed]
        names = F.transform(given, lambda e: e["key"])
        fits = F.size(F.array_except(F.array(*map(F.lit, required)).cast("array<string>"), names)) == 0
        verdict = F.when(name == tool, fits & F.forall(given, well_typed(parameters))).otherwise(verdict)
    return F.coalesce(verdict, F.lit(False))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """One row per call, and per result that no call asked for.

    ``calls`` has conv_id, turn, call_id, name, arguments (JSON text) and after;
    ``results`` has conv_id, turn, call_id and content; ``tools`` maps a tool's
    name to its parameters as (type, required).  Returns conv_id, depth, turn,
    call_id, status and ``json`` — the linked call with sorted keys and without
    spare white space.

    Of repeated identifiers the row of the first turn counts.  Rows without
    conversation or identifier can't be linked: such calls are returned as
    ``no_id``, such results as ``no_call``.  Other states are ``ok``,
    ``unknown_tool``, ``invalid_arguments``, ``circular`` and ``no_result``.
    """
    columns = ["turn", "name", "arguments", "after"]
    linkable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = calls.where(linkable).groupBy(*KEY).agg(F.min(F.struct(*columns)).alias("call"))
    first = first.select(*KEY, "call.*").join(depths(first.select(*KEY, "call.after")), KEY)
    answers = results.where(linkable).groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("result"))
    joined = first.withColumn("called", F.lit(True)).join(answers, KEY, "full_outer")
    loose = calls.where(~linkable).select(*KEY, *columns).withColumn("called", F.lit(True))
    stray = results.where(~linkable).select(*KEY, F.struct("turn", "content").alias("result"))
    rows = joined.unionByName(loose, allowMissingColumns=True).unionByName(stray, allowMissingColumns=True)
    parsed = F.try_parse_json("arguments")
    status = (
        F.when(F.col("called").isNull(), "no_call")
        .when(~linkable, "no_id")
        .when(~F.coalesce(F.col("name").isin(*tools), F.lit(False)), "unknown_tool")
        .when(~fits_schema(F.col("name"), parsed, tools), "invalid_arguments")
        .when(F.col("depth").isNull(), "circular")
        .when(F.col("result").isNull(), "no_result")
        .otherwise("ok")
    )
    # Parsing sorts the keys of the arguments; the outer keys are in order here.
    line = F.to_json(
        F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), "name", F.col("result.content").alias("result"))
    )
    return rows.select(
        "conv_id", "depth", F.coalesce("turn", "result.turn").alias("turn"), "call_id", status.alias("status"), line.alias("json")
    )
