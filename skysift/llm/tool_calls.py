"""Tool calls in conversations: linked to their results, ordered, validated, written as JSON.

Everything is DataFrame functions: hash joins on the call id, one join round per level of
dependency, and variants for validation and canonical JSON (sorted keys, no spaces).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.session import saved, shared_dir

KEY = ["conv_id", "call_id"]


def dependency_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that need no other, else one more than their latest need.

    ``calls`` has ``needs``, the ids of calls in the same conversation whose results a call uses.
    Unknown ids count as met.  Calls in or behind a cycle get no row.
    """
    shared_dir(calls.sparkSession)
    edges = calls.select(*KEY, F.explode(F.array_distinct("needs")).alias("need")).where("need is not null")
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    edges = edges.join(known, ["conv_id", "need"]).transform(saved)
    waiting = edges.groupBy(*KEY).agg(F.count("*").alias("n_needs")).transform(saved)
    steps = calls.select(*KEY).join(waiting, KEY, "left_anti").withColumn("step", F.lit(0)).transform(saved)
    while not waiting.isEmpty():
        met = edges.join(steps.select("conv_id", F.col("call_id").alias("need"), "step"), ["conv_id", "need"])
        ready = met.groupBy(*KEY).agg(F.count("*").alias("n_met"), (F.max("step") + 1).alias("step"))
        ready = ready.join(waiting, KEY).where("n_met = n_needs").select(*KEY, "step").transform(saved)
        if ready.isEmpty():
            break
        waiting = waiting.join(ready, KEY, "left_anti").transform(saved)
        steps = steps.union(ready).transform(saved)
    return steps


def argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """(conv_id, call_id, errors) for calls whose arguments break their tool's schema.

    ``schemas`` has a row (tool, parameter, type, required) per parameter; type is string,
    integer, number, boolean, array or object.  Arguments must be one JSON object.
    """
    parsed = calls.select(*KEY, "tool", F.try_parse_json("arguments").alias("v"))
    parsed = parsed.withColumn("is_object", F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)))
    given = parsed.where("is_object").select(*KEY, "tool", F.explode(F.from_json(F.to_json("v"), "map<string,variant>")).alias("parameter", "value"))
    kind = F.schema_of_variant("value")
    name = (F.when(kind == "STRING", "string").when(kind == "BIGINT", "integer").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").when(kind == "VOID", "null").otherwise("number"))
    given = given.select(*KEY, "tool", "parameter", name.alias("found"))
    wanted = schemas.select("tool", "parameter", "type", "required").dropDuplicates(["tool", "parameter"])
    checked = given.join(wanted, ["tool", "parameter"], "left")
    fits = (F.col("found") == F.col("type")) | ((F.col("found") == "integer") & (F.col("type") == "number"))
    wrong = checked.where(F.col("type").isNull() | ~fits).select(*KEY, F.when(
        F.col("type").isNull(), F.concat(F.lit("unknown parameter "), "parameter")).otherwise(
        F.concat("parameter", F.lit(" is "), "found", F.lit(", not "), "type")).alias("error"))
    missing = parsed.where("is_object").select(*KEY, "tool").join(wanted.where("required"), "tool").join(
        given.select(*KEY, "parameter"), [*KEY, "parameter"], "left_anti").select(*KEY, F.concat(F.lit("missing "), "parameter").alias("error"))
    malformed = parsed.where("not is_object").select(*KEY, F.lit("arguments are no JSON object").alias("error"))
    no_tool = calls.join(wanted.select("tool").distinct(), "tool", "left_anti").select(*KEY, F.lit("unknown tool").alias("error"))
    errors = wrong.union(missing).union(malformed).union(no_tool)
    return errors.groupBy(*KEY).agg(F.array_sort(F.collect_set("error")).alias("errors"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call or unmatched result, in an order that ``conv_id, step, call_id`` gives.

    ``calls``: conv_id, call_id, turn, tool, arguments (JSON text), needs (array of call ids).
    ``results``: conv_id, call_id, turn, content.  Of rows that repeat an id, the earliest turn
    counts, then the smallest content.  ``status`` is ok, invalid (see ``errors``), pending (no
    result), cyclic (needs itself, ``step`` NULL) or orphan (a result without a call).  ``json``
    is the canonical message.  Rows without a conversation or call id are left out.
    """
    def first(df: DataFrame, *columns: str) -> DataFrame:
        rows = df.where("conv_id is not null and call_id is not null").groupBy(*KEY).agg(F.min(F.struct(*columns)).alias("r"))
        return rows.select(*KEY, "r.*")

    calls = first(calls, "turn", "tool", "arguments", "needs").transform(saved)
    results = first(results, "turn", "content").withColumnRenamed("turn", "result_turn")
    linked = calls.join(results, KEY, "full").join(dependency_steps(calls), KEY, "left").join(argument_errors(calls, schemas), KEY, "left")
    status = (F.when(F.col("turn").isNull() & F.col("result_turn").isNotNull() & F.col("tool").isNull(), "orphan")
              .when(F.col("step").isNull(), "cyclic").when(F.col("errors").isNotNull(), "invalid")
              .when(F.col("content").isNull(), "pending").otherwise("ok"))
    message = F.struct(F.coalesce(F.try_parse_json("arguments"), F.parse_json(F.to_json(F.struct(F.col("arguments").alias("text"))))).alias("arguments"),
                       F.col("call_id").alias("id"), F.col("content").alias("result"), "tool")
    return linked.select(*KEY, "step", "tool", status.alias("status"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
                         "turn", "result_turn", F.to_json(message).alias("json"))
