"""Link the tool calls of chats to their results, check their arguments, and write both as canonical JSON.

Calls and results are joined by conversation and call id.  An argument can stand
for the result of another call, written as {"$result": id}; such calls come after
the ones they need.  The order is found over all conversations at once, so a very
long conversation is spread over the cluster like any other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.session import checkpoint_root

TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}


def canonical(value: Any) -> str:
    """JSON with sorted keys and without white space, so that equal values are equal texts."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"), allow_nan=False)


def problems(value: Any, schema: dict, at: str = "$") -> Iterator[str]:
    """Where a value breaks a JSON schema (type, enum, properties, required, additionalProperties, items, minimum, maximum).

    A reference to another call's result fits everywhere: its value isn't known yet.
    """
    if isinstance(value, dict) and value.keys() == {"$result"}:
        return
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        yield f"{at}: not of type {kind}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{at}: not one of the values allowed"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value)
        for name, part in sorted(value.items()):
            if name in known:
                yield from problems(part, known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{at}.{name}: unknown"
    elif isinstance(value, list) and "items" in schema:
        for i, part in enumerate(value):
            yield from problems(part, schema["items"], f"{at}[{i}]")
    elif isinstance(value, (int, float)):
        if value < schema.get("minimum", value):
            yield f"{at}: below {schema['minimum']}"
        if value > schema.get("maximum", value):
            yield f"{at}: above {schema['maximum']}"


def needed(value: Any) -> Iterator[str]:
    """The ids of the calls whose results a value refers to."""
    if isinstance(value, dict) and value.keys() == {"$result"}:
        yield str(value["$result"])
    else:
        for part in value.values() if isinstance(value, dict) else value if isinstance(value, list) else ():
            yield from needed(part)


def checked(name: str | None, arguments: str | None, schemas: dict[str, dict]) -> tuple[str | None, list[str], list[str]]:
    """Canonical arguments, what is wrong with them, and which calls they need."""
    try:
        value = json.loads(arguments or "")
        text = canonical(value)
    except (ValueError, RecursionError):
        return None, ["$: no JSON"], []
    found = list(problems(value, schemas[name])) if name in schemas else ["unknown tool"]
    return text, found, sorted(set(needed(value)))


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Calls (conv_id, turn, call_id, name, arguments) and results (conv_id, turn, call_id, content)
    -> conv_id, call_id, turn, level, status, problems, message.

    One row per call id of a conversation.  ``level`` is 0 for calls that need
    no other, else one more than the highest level they need; order by level
    and turn.  ``status`` is the first that holds of: no_call (a result alone),
    circular (the call needs itself, perhaps through others, or a missing call;
    its level is null), invalid, no_result, linked.

    Of calls with the same id the one with the lowest turn counts, of results
    too; ties go to the smallest text.  Rows without conv_id or call_id cannot
    be linked and are left out.
    """
    checkpoint_root(calls.sparkSession)
    ids = ["conv_id", "call_id"]
    first = lambda rows, *columns: rows.dropna(subset=ids).groupBy(*ids).agg(F.min(F.struct("turn", *columns)).alias("first"))
    linked = first(calls, "name", "arguments").withColumnRenamed("first", "call").join(first(results, "content").withColumnRenamed("first", "result"), ids, "full")
    flat = linked.select(*ids, F.coalesce("call.turn", "result.turn").cast("long").alias("turn"), F.col("call.name").alias("name"),
                         F.col("call.arguments").alias("arguments"), F.col("result.content").alias("content"), F.col("call").isNotNull().alias("called"), F.col("result").isNotNull().alias("answered"))

    def write(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, found, needs = checked(row["name"], row["arguments"], schemas) if row["called"] else (None, [], [])
                message = {"arguments": json.loads(text) if text else None, "id": row["call_id"], "name": row["name"], "result": row["content"]}
                rows.append((found, needs, canonical(message)))
            columns = list(zip(*rows)) or [(), (), ()]
            kinds = [pa.list_(pa.string()), pa.list_(pa.string()), pa.string()]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in (*ids, "turn", "called", "answered")), *map(pa.array, columns, kinds)], [*ids, "turn", "called", "answered", "problems", "needs", "message"])

    kinds = dict(flat.dtypes)
    written = flat.select(*ids, "turn", "name", "arguments", "content", "called", "answered").mapInArrow(
        write, f"conv_id {kinds['conv_id']}, call_id {kinds['call_id']}, turn long, called boolean, answered boolean, problems array<string>, needs array<string>, message string").checkpoint()
    return written.join(_levels(written), ids, "left").select(
        *ids, "turn", "level",
        F.when(~F.col("called"), "no_call").when(F.col("level").isNull(), "circular").when(F.size("problems") > 0, "invalid").when(~F.col("answered"), "no_result").otherwise("linked").alias("status"),
        "problems", "message")


def _levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id, level.

    Calls that need one other form chains.  Each finds the start of its chain in
    rounds that double the reach, so long chains take few.  Calls that need
    several are settled round by round, once the starts of all these are.
    """
    ids = ["conv_id", "call_id"]
    calls = calls.select(*ids, "called", "needs").checkpoint()
    moving = calls.where(F.size("needs") == 1).select(*ids, F.col("needs")[0].alias("start"), F.lit(1).alias("steps"))
    chained, before, left = moving.limit(0), None, moving.count()
    while left and left != before:  # in the end only circular calls move
        ahead = chained.unionByName(moving).select("conv_id", F.col("call_id").alias("start"), F.col("start").alias("next"), F.col("steps").alias("more"))
        jumped = moving.join(ahead, ["conv_id", "start"], "left").select(
            *ids, F.coalesce("next", "start").alias("start"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("next").isNotNull().alias("moved")).checkpoint()
        chained = chained.unionByName(jumped.where("not moved").drop("moved"))
        moving = jumped.where("moved").drop("moved")
        before, left = left, moving.count()

    found = calls.where(F.col("called") & (F.size("needs") == 0)).select(*ids, F.lit(0).alias("level"))
    starts = chained.select("conv_id", F.col("call_id").alias("need"), "start", "steps")
    waiting = calls.where(F.size("needs") > 1).select(*ids, F.size("needs").alias("n"), F.explode("needs").alias("need")).join(starts, ["conv_id", "need"], "left").select(
        *ids, "n", F.coalesce("start", "need").alias("need"), (F.coalesce("steps", F.lit(0)) + 1).alias("steps")).checkpoint()
    left = waiting.count()
    while left:
        known = waiting.join(found.select("conv_id", F.col("call_id").alias("need"), "level"), ["conv_id", "need"])
        ready = known.groupBy(*ids).agg(F.count(F.lit(1)).alias("known"), F.first("n").alias("n"), F.max(F.col("level") + F.col("steps")).alias("level")).where("known = n").select(*ids, "level").checkpoint()
        found = found.unionByName(ready)
        waiting = waiting.join(ready, ids, "left_anti").checkpoint()
        before, left = left, waiting.count()
        if left == before:
            break
    return found.unionByName(chained.join(found.withColumnRenamed("call_id", "start"), ["conv_id", "start"]).select(*ids, (F.col("level") + F.col("steps")).alias("level")))
