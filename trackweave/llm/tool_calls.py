"""Chat messages with tool calls, linked, checked and written as canonical JSON.

Calls are joined with their results by identifier.  Arguments may refer to results of other
calls, ``{"$result": "<id>"}`` in place of a value; calls are then ordered so that each comes after
those whose results it needs.  Arguments are checked against the tools' parameters.  Every row
is written as JSON with sorted keys and no white space.  Only DataFrame functions are used, and
no step gathers a conversation, so one of any length is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.session import ensure_checkpoint_dir

#: JSON types of parameters by the start of Spark's name for the value's type.
JSON_TYPES = {"BIGINT": "number", "DOUBLE": "number", "DECIMAL": "number", "STRING": "string", "BOOLEAN": "boolean",
              "ARRAY": "array", "OBJECT": "object", "VOID": "null"}
KEYS = ["conv_id", "call_id"]


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for calls that need no result, else one more than those they need.

    Calls that wait for each other, or for a call that doesn't exist, get no row.  There are as many
    steps as the longest chain of calls has links.
    """
    ensure_checkpoint_dir(calls.sparkSession)
    named = F.regexp_extract_all("arguments", F.lit(r'\{\s*"\$result"\s*:\s*"([^"\\]+)"\s*\}'), F.lit(1))
    needs = calls.select(*KEYS, F.explode(named).alias("needed")).distinct().checkpoint()
    placed = calls.select(*KEYS).distinct().join(needs, KEYS, "left_anti").withColumn("level", F.lit(0)).checkpoint()
    done, level = placed, 0
    while needs.head(1) and placed.head(1):
        level += 1
        met = done.select("conv_id", F.col("call_id").alias("needed"))
        open_ = needs.join(met, ["conv_id", "needed"], "left_anti")
        waiting = needs.select(*KEYS).distinct()
        placed = waiting.join(open_, KEYS, "left_anti").withColumn("level", F.lit(level)).checkpoint()
        needs = needs.join(placed, KEYS, "left_anti").checkpoint()
        done = done.unionByName(placed)
    return done


def argument_errors(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``conv_id, call_id, errors``: sorted messages for calls whose arguments don't fit their tool.

    ``parameters(tool, parameter, type, required)`` has a row per parameter; a reference to a
    result fits any type.
    """
    parsed = calls.select(*KEYS, "tool", F.try_parse_json("arguments").alias("value"))
    is_object = F.schema_of_variant("value").startswith("OBJECT")
    broken = parsed.where(F.coalesce(~is_object, F.lit(True))).select(*KEYS, F.lit("arguments are not a JSON object").alias("error"))
    objects = parsed.where(is_object)
    given = objects.select(*KEYS, "tool", F.explode(F.from_json(F.to_json("value"), "map<string,variant>")).alias("parameter", "value"))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))[kind]
    given = given.select(*KEYS, "tool", "parameter", F.coalesce(json_type, F.lit("other")).alias("given"),
                         F.try_variant_get("value", "$['$result']", "string").isNotNull().alias("refers"))
    against = given.join(parameters, ["tool", "parameter"], "left")
    misfit = F.when(F.col("type").isNull(), F.concat(F.lit("unknown parameter "), "parameter")).when(
        ~F.col("refers") & (F.col("given") != F.col("type")), F.concat("parameter", F.lit(" is not of type "), "type"))
    missing = (objects.select(*KEYS, "tool").join(parameters.where("required"), "tool")
               .join(given.select(*KEYS, "tool", "parameter"), [*KEYS, "tool", "parameter"], "left_anti")
               .select(*KEYS, F.concat(F.lit("missing parameter "), "parameter").alias("error")))
    errors = broken.unionByName(against.select(*KEYS, misfit.alias("error")).where("error is not null")).unionByName(missing)
    return errors.groupBy(*KEYS).agg(F.array_sort(F.collect_set("error")).alias("errors"))


def format_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call with its result, and per result without a call.

    ``calls(conv_id, call_id, turn, tool, arguments)``, ``results(conv_id, call_id, turn, text)``.
    Output: ``conv_id, call_id, level, status, errors, message``; sorting a conversation by level,
    then id, puts every call after those it needs.  Status: ``ok``, ``invalid`` (see errors),
    ``unanswered``, ``blocked`` (no order exists) or ``orphan`` (a result without a call).  Exact
    repeats count once; an id used for several calls or results gives a row for each pair.  Rows
    without conversation or id can't be linked and are left out.
    """
    keyed = "conv_id is not null and call_id is not null"
    calls = calls.where(keyed).select(*KEYS, F.col("turn").alias("call_turn"), "tool", "arguments", F.lit(True).alias("called")).distinct()
    results = results.where(keyed).select(*KEYS, F.col("turn").alias("result_turn"), F.col("text").alias("result"),
                                          F.lit(True).alias("answered")).distinct()
    linked = (calls.join(results, KEYS, "full").join(call_levels(calls), KEYS, "left")
              .join(argument_errors(calls, parameters), KEYS, "left"))
    status = (F.when(F.col("called").isNull(), "orphan").when(F.col("errors").isNotNull(), "invalid")
              .when(F.col("level").isNull(), "blocked").when(F.col("answered").isNull(), "unanswered").otherwise("ok"))
    # Fields in the order of their names; parsed JSON keeps its keys sorted at every depth.
    message = F.to_json(F.struct(F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.struct("arguments"))).alias("arguments"),
                                 F.col("call_id").alias("id"), "result", "tool"))
    return linked.select(*KEYS, "call_turn", "result_turn", "level", status.alias("status"),
                         F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), message.alias("message"))
