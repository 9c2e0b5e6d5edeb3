"""Tool calls of conversations, linked with their results and written as canonical JSON.

Calls and results meet in a hash join on conversation and call id. A call can name others whose results it uses; calls
are put in topological order by conversation. Arguments are validated against a schema for each tool.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecard.operators.sequence import position_within
from timecard.session import cut_lineage

KEY = ["conv_id", "call_id"]
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
          "null": type(None)}


def schema_errors(value: object, schema: dict, at: str = "$") -> list[str]:
    """Where a JSON value breaks a schema (type, enum, minimum, maximum, properties, required, additionalProperties, items)."""
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or (isinstance(value, bool) and kind in ("integer", "number"))):
        return [f"{at}: not of type {kind}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{at}: not an allowed value")
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        errors.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, item in sorted(value.items()):
            if name in known:
                errors += schema_errors(item, known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{at}[{i}]")]
    return errors


def canonical_json(value: object) -> str:
    """JSON with sorted keys and without spaces, so that equal values are written alike."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _not_json(text: str) -> None:
    raise ValueError(text)


def _finite(text: str) -> float:
    number = float(text)
    return number if math.isfinite(number) else _not_json(text)


def _message(name: str | None, call_id: str | None, arguments: str | None, results: list[str] | None,
             schemas: dict[str, dict]) -> tuple[str, list[str]]:
    if name is None:
        return canonical_json({"id": call_id, "results": results or []}), []
    def message(value: object) -> str:
        return canonical_json({"id": call_id, "name": name, "arguments": value, "results": results or []})

    try:
        value = json.loads(arguments or "", parse_constant=_not_json, parse_float=_finite)
        errors = schema_errors(value, schemas[name]) if name in schemas else [f"unknown tool {name}"]
        written = message(value)
        written.encode()
        return written, errors
    except UnicodeEncodeError:
        return message(arguments), ["$: half of a surrogate pair"]
    except ValueError:
        return message(arguments), ["$: not JSON"]
    except RecursionError:
        return message(arguments), ["$: nested too deeply"]


def _write(schemas: dict[str, dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_message(*row, schemas) for row in zip(
                *(batch.column(c).to_pylist() for c in ("name", "call_id", "arguments", "results")))]
            kept = batch.select(["conv_id", "call_id", "turn", "level"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([m for m, _ in made], pa.string()),
                 pa.array([e for _, e in made], pa.list_(pa.string())),
                 pa.array([len(r or []) for r in batch.column("results").to_pylist()], pa.int32())],
                names=["conv_id", "call_id", "turn", "level", "message", "errors", "n_results"])
    return write


def conversation_levels(needs: dict[str, set[str]]) -> dict[str, int]:
    """Levels of one conversation's calls, from the ids that each needs; see `call_levels`."""
    waiting = {call: len(own & needs.keys()) for call, own in needs.items()}
    users: dict[str, list[str]] = {}
    for call, own in needs.items():
        for need in own & needs.keys():
            users.setdefault(need, []).append(call)
    levels = {call: 0 for call, count in waiting.items() if not count}
    ready = list(levels)
    for call in ready:  # calls join the end of the list once all their needs are in it
        for user in users.get(call, ()):
            waiting[user] -= 1
            if not waiting[user]:
                levels[user] = levels[call] + 1
                ready.append(user)
    return levels


def _order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Levels of conversations whose calls come in a row."""
    now, needs, done = None, {}, []

    def found() -> pa.RecordBatch:
        rows = [(conv_id, call, level) for conv_id, own in done for call, level in conversation_levels(own).items()]
        columns = zip(*rows) if rows else [[]] * 3
        types = (pa.string(), pa.string(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*KEY, "level"])

    for batch in batches:
        for conv_id, call_id, own in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != now:
                done += [(now, needs)] if needs else []
                now, needs = conv_id, {}
            needs.setdefault(call_id, set()).update(own or [])
        yield found()
        done = []
    done = [(now, needs)] if needs else []
    yield found()


def call_levels(calls: DataFrame) -> DataFrame:
    """Return conv_id, call_id and level: 0 without needs, else one more than the highest level among the needs.

    Needs that name no call of the conversation are met. Calls in a circle, or behind one, have no row. One task orders a
    conversation's calls in a single pass, however long their chains are; it gets their ids only, no texts.
    """
    ids = calls.select(F.col("conv_id").cast("string"), F.col("call_id").cast("string"), "needs")
    levels = ids.repartition("conv_id").sortWithinPartitions("conv_id").mapInArrow(
        _order, "conv_id string, call_id string, level int")
    return levels.select(*(F.col(name).cast(calls.schema[name].dataType).alias(name) for name in KEY), "level")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link tool calls with their results.

    `calls` has conv_id, turn, call_id, name, arguments (JSON text) and needs (ids of calls whose results it uses);
    `results` has conv_id, turn, call_id and content. `schemas` holds a JSON schema for each tool's arguments.

    Returns one row for each call, and for each id that only results name: conv_id, call_id, turn, level (null in or behind
    a circle of needs, and without a call), position (from 0 in the conversation, by level, turn and id, those without
    level last), status (answered, unanswered, or orphan without a call), errors (where arguments break their schema)
    and message (canonical JSON of the call and its results by turn). Of calls that repeat an id, the earliest counts. Rows
    without conv_id or call_id can't be linked and are left out; a null name counts as an unknown tool. Arguments that JSON,
    Unicode or the parser's depth can't hold are kept as text, with an error.
    """
    usable = "conv_id is not null and call_id is not null"
    facts = F.struct("turn", F.coalesce("name", F.lit("")).alias("name"), "arguments", "needs")
    one = cut_lineage(calls.where(usable).groupBy(*KEY).agg(F.min(facts).alias("c")).select(*KEY, "c.*"))
    answers = results.where(usable).groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("turn", "content"))).alias("r"))
    linked = (one.drop("needs").join(answers, KEY, "full").join(call_levels(one), KEY, "left")
              .select(*KEY, F.coalesce("turn", F.col("r")[0]["turn"]).alias("turn"), "level", "name", "arguments",
                      F.col("r.content").alias("results")))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in linked.select(*KEY, "turn", "level").schema)
    written = linked.mapInArrow(_write(schemas), f"{schema}, message string, errors array<string>, n_results int")
    order = [F.col("level").asc_nulls_last(), F.col("turn").asc(), F.col("call_id").asc()]
    status = (F.when(F.get_json_object("message", "$.name").isNull(), "orphan")
              .when(F.col("n_results") > 0, "answered").otherwise("unanswered"))
    return position_within(written, ["conv_id"], order).select(*KEY, "turn", "level", "position", status.alias("status"),
                                                               "errors", "message")
