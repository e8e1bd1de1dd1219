"""Tool calls of conversations, linked with their results and written as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom import session
from keyloom.llm.steps import stored

KEY = ["conv_id", "call_id"]
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def faults(value: object, schema: dict, at: str = "") -> list[str]:
    """What a value breaks of a schema with type, enum, properties, required, additionalProperties and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = lambda k: (isinstance(value, TYPES[k]) or k == "integer" and isinstance(value, float) and value.is_integer()) and (k == "boolean" or not isinstance(value, bool))
    if kinds and not any(map(fits, kinds)):
        return [f"{at or 'arguments'}: not of type {' or '.join(kinds)}"]
    found = [f"{at or 'arguments'}: not one of the allowed values"] if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]) else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}{k}: missing" for k in schema.get("required", []) if k not in value]
        found += [f"{at}{k}: unknown" for k in value if k not in known and schema.get("additionalProperties") is False]
        found += [f for k, v in value.items() if k in known for f in faults(v, known[k], f"{at}{k}.".rstrip(".") if not isinstance(v, dict) else f"{at}{k}.")]
    if isinstance(value, list) and "items" in schema:
        found += [f for n, v in enumerate(value) for f in faults(v, schema["items"], f"{at}[{n}]")]
    return found


def parsed(text: str) -> object:
    """The value of a JSON text. NaN and Infinity, and characters that no text can hold, are errors."""

    def refuse(name: str):
        raise ValueError(name)

    value = json.loads(text, parse_constant=refuse)
    canonical(value).encode()
    return value


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and letters as they are: equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _followed(calls: DataFrame) -> DataFrame:
    """For each call with one need, the end of its chain (``need``), the first call that has none or several, and the ``distance`` to it.

    Each round doubles the distance that every call has covered, so rounds grow with the logarithm of the chain. In a circle no
    round finds an end.
    """
    ends = stored(calls.where("size(needs) = 1").select(*KEY, F.col("needs")[0].alias("need"), F.lit(1).alias("distance")), "chains")
    longest, covered = ends.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0, 1
    while covered < longest:
        further = ends.select("conv_id", F.col("call_id").alias("need"), F.col("need").alias("next"), F.col("distance").alias("more"))
        ends = ends.join(further, ["conv_id", "need"], "left")
        ends = stored(ends.select(*KEY, F.coalesce("next", "need").alias("need"), (F.col("distance") + F.coalesce("more", F.lit(0))).alias("distance")), "chains")
        covered *= 2
    return ends


def steps_of(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and step: 0 for a call that needs no other, else one more than the last step that it needs.

    Chains of calls with one need each are skipped in one go. A round then settles the calls with several needs whose last need
    was settled in the round before; it reads only the newest steps and what has been met so far. Calls in a circle, or that need a missing call, get no row.
    """
    spark = calls.sparkSession
    calls = stored(calls.select(*KEY, F.array_distinct(F.coalesce("needs", F.array().cast("array<string>"))).alias("needs")), "needs")
    chains = _followed(calls)
    links = calls.where("size(needs) > 1").select(*KEY, F.size("needs").alias("n"), F.explode("needs").alias("need"))
    ends = chains.select("conv_id", F.col("call_id").alias("need"), F.col("need").alias("end"), "distance")
    links = links.join(ends, ["conv_id", "need"], "left")
    links = stored(links.select(*KEY, "n", F.coalesce("end", "need").alias("need"), (F.coalesce("distance", F.lit(0)) + 1).alias("distance")), "links")

    steps, met = session.run_dir(spark, "steps"), session.run_dir(spark, "met")
    newest, turn = calls.where("size(needs) = 0").select(*KEY, F.lit(0).alias("step")), 0
    newest.write.parquet(f"{steps}/round=0")
    form, several = newest.schema, not links.isEmpty()
    while several:
        newest = spark.read.schema(form).parquet(f"{steps}/round={turn}").withColumnRenamed("call_id", "need")
        turn += 1
        found = links.join(newest, ["conv_id", "need"]).groupBy(*KEY, "n").agg(F.count("*").alias("met"), F.max(F.col("step") + F.col("distance")).alias("step"))
        found.write.parquet(f"{met}/round={turn}")
        so_far = spark.read.schema(T.StructType([*found.schema, T.StructField("round", T.IntegerType())])).parquet(met).groupBy(*KEY, "n").agg(*(F.expr(e) for e in ("sum(met) AS met", "max(step) AS step", "max(round) AS round")))
        so_far.where((F.col("met") == F.col("n")) & (F.col("round") == turn)).select(*KEY, "step").write.parquet(f"{steps}/round={turn}")
        several = not spark.read.schema(form).parquet(f"{steps}/round={turn}").isEmpty()
    settled = spark.read.schema(form).parquet(steps).select(*KEY, "step")
    last = settled.withColumnRenamed("call_id", "need")
    return settled.unionByName(chains.join(last, ["conv_id", "need"]).select(*KEY, (F.col("step") + F.col("distance")).alias("step")))


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each tool call, with its result, its place in the order of execution and its canonical JSON.

    calls: conv_id, call_id, turn, name, arguments (JSON) and needs (call_ids whose results it uses). results: conv_id, call_id, turn
    and content. schemas: the schema of the arguments by tool name; only the driver's copy grows with the number of tools.
    Returns conv_id, call_id, turn, step, result_turn, valid, faults and json. Sorting a conversation by
    step, turn and call_id puts every call after those it needs. step is null for calls in a circle or with missing needs.

    Calls and results are joined by conversation and call, so a long conversation is spread over tasks. Of rows that repeat a call
    the one of the first turn counts, and of its results the first one at or after it. Rows without conv_id or
    call_id are left out. A call without result has a null result. Arguments that are null, no JSON or nested too deeply to be read are a fault, and
    are written as the text they are.
    """
    whole = lambda df: df.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    first = whole(calls).groupBy(*KEY).agg(F.min(F.struct("turn", "name", "arguments", "needs")).alias("call")).select(*KEY, "call.*")
    first = stored(first, "calls")
    answers = whole(results).select(*KEY, F.col("turn").alias("result_turn"), F.col("content").alias("result")).join(first.select(*KEY, "turn"), KEY)
    answers = answers.where("result_turn >= turn OR turn IS NULL").groupBy(*KEY).agg(F.min(F.struct("result_turn", "result")).alias("answer")).select(*KEY, "answer.*")
    linked = first.drop("needs").join(answers, KEY, "left").join(steps_of(first), KEY, "left")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, texts = [], []
            for call_id, name, arguments, result in zip(frame.call_id, frame.name_, frame.arguments, frame.result):
                try:
                    value = parsed(arguments)
                    wrong = faults(value, schemas[name]) if name in schemas else ["name: no such tool"]
                except (TypeError, ValueError, RecursionError):
                    value, wrong = arguments, ["arguments: not JSON"]
                found.append(wrong)
                texts.append(canonical({"id": call_id, "name": name, "arguments": value, "result": result}))
            yield frame[["conv_id", "call_id", "turn", "step", "result_turn"]].assign(valid=[not x for x in found], faults=found, json=texts)

    kind = dict(linked.dtypes)
    schema = f"conv_id {kind['conv_id']}, call_id {kind['call_id']}, turn {kind['turn']}, step int, result_turn {kind['result_turn']}, valid boolean, faults array<string>, json string"
    return linked.withColumnRenamed("name", "name_").mapInPandas(write, schema)
