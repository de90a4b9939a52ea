"""A user's row function over whole message logs, with schemas that describe what the function returns."""

from __future__ import annotations

import decimal
import json
import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.columns import METADATA_PREFIX
from ferry.operators.ordering import totals_up_to_markers
from ferry.operators.rows import ExactNumber, RowFunction, json_kind, row_encoder, ship_library
from ferry.session import scratch_path
from ferry.sources.messages import DEFAULT_STREAM

_JSON_SPACE = " \t\n\r"
_SURROGATE = re.compile("[\ud800-\udfff]")


def parse_message(line: str) -> dict | None:
    """The JSON object in a line, or null; of repeated keys the last one counts and numbers keep all their digits."""

    def refuse(name: str):
        raise ValueError(f"{name} is not JSON")

    try:
        found = json.loads(line, parse_float=lambda digits: ExactNumber(decimal.Decimal(digits)), parse_constant=refuse)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def message_writer():
    """An encoder of messages as JSON lines; halves of surrogate pairs, which UTF-8 lacks, stay escaped."""
    encode = row_encoder()
    return lambda message: _SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", encode(message))


def output_schema(
    message: dict, record: dict, renames: Mapping[str, str], key: Sequence[str], sql_types: Mapping[str, str]
) -> dict:
    """A SCHEMA message rewritten to describe ``record``, the first one that follows it.

    A column keeps the definition of the source column it comes from, by ``renames`` or else by its name.  Other
    columns are typed by their value and may be null; a null value counts as text.  The upsert ``key`` is the key
    only if all of it is among the columns.
    """
    schema = message.get("schema") if isinstance(message.get("schema"), dict) else {}
    declared = schema.get("properties") if isinstance(schema.get("properties"), dict) else {}
    source = {new: old for old, new in renames.items() if old in declared}
    properties = {}
    for name, value in record.items():
        origin = source.get(name, None if name in renames else name)
        known = declared.get(origin) if isinstance(declared.get(origin), dict) else None
        properties[name] = dict(known) if known is not None else {"type": [json_kind(value) or "string", "null"]}
        if name in sql_types:
            properties[name]["x-sql-datatype"] = sql_types[name]
    whole = all(name in properties for name in key)
    return {**message, "schema": {**schema, "properties": properties}, "key_properties": list(key) if whole else []}


def _run_on_lines(lines: DataFrame, fn: RowFunction, drop: Sequence[str], renames: Mapping[str, str]) -> DataFrame:
    """``(run_id, line_no, line, kind, stream, error)`` of every line that is not blank.

    ``kind`` is record, schema, filtered, failed or other; records carry their new line, failed ones the old one.
    """
    gone = set(drop)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = message_writer()

        def outcome(text: str) -> tuple[str, str, str | None, str | None]:
            message = parse_message(text)
            kind = message.get("type") if message else None
            kind = kind.upper() if isinstance(kind, str) else None
            if kind not in ("RECORD", "SCHEMA"):
                return text, "other", None, None
            stream = message.get("stream")
            stream = DEFAULT_STREAM if stream is None else str(stream)
            if kind == "SCHEMA":
                return text, "schema", stream, None
            record = message.get("record")
            if not isinstance(record, dict):
                return text, "failed", stream, "the message holds no record"
            try:
                found = fn({renames.get(k, k): v for k, v in record.items() if not k.startswith(METADATA_PREFIX) and k not in gone})
                if found is None:
                    return text, "filtered", stream, None
                if not isinstance(found, dict):
                    return text, "failed", stream, f"transform returned {type(found).__name__}, not a row"
                kept = {k: v for k, v in found.items() if not str(k).startswith(METADATA_PREFIX)}
                return write({**message, "record": kept}), "record", stream, None
            except Exception as e:
                return text, "failed", stream, f"{type(e).__name__}: {e}"

        for batch in batches:
            texts = [(line or "").strip(_JSON_SPACE) for line in batch.column("line").to_pylist()]
            found = [outcome(text) for text in texts]
            columns = zip(*found) if found else [[]] * 4
            out = [batch.column("run_id"), batch.column("line_no"), *(pa.array(x, pa.string()) for x in columns)]
            yield pa.RecordBatch.from_arrays(out, ["run_id", "line_no", "line", "kind", "stream", "error"])

    ship_library()
    written = lines.where(~F.col("line").rlike(r"^\s*$")).select("run_id", "line_no", "line")
    return written.mapInArrow(run, "run_id string, line_no long, line string, kind string, stream string, error string")


def rewrite_with_function(
    lines: DataFrame, fn: RowFunction, drop: Sequence[str] = (), renames: Mapping[str, str] | None = None,
    key: Sequence[str] = (), sql_types: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run ``fn`` on every stream's records; returns the new lines and the records it failed on.

    ``lines`` holds ``run_id``, ``line_no`` and ``line``.  Metadata columns are removed, then ``drop``, then columns
    are renamed, then the function decides what a record becomes; filtered and failed records give no line.  A SCHEMA
    gives a line only if a kept record of its stream follows before the stream's next SCHEMA, and describes that record.
    Other messages and text pass on.  The function runs once per record; schemas find their record across partitions,
    however long a run is.
    """
    renames, sql_types = dict(renames or {}), dict(sql_types or {})
    path = scratch_path(lines.sparkSession, "message-outcomes")
    _run_on_lines(lines, fn, drop, renames).write.parquet(path)
    found = lines.sparkSession.read.parquet(path)

    of_stream = found.where(F.col("kind").isin("record", "schema")).select(
        F.to_json(F.array("run_id", "stream")).alias("place"), (-F.col("line_no")).alias("back"), "run_id", "line_no", "kind"
    )
    markers = of_stream.where("kind = 'schema'").select("place", (F.col("back") - 1).alias("back"), F.to_json(F.struct("run_id", "line_no")).alias("_id"))
    after = totals_up_to_markers(of_stream, markers, "place", "back", "kind").where("last_le.value = 'record'")
    pairs = after.select(F.from_json("_id", "run_id string, line_no long").alias("at"), (-F.col("last_le.pos")).alias("first_no")).select("at.*", "first_no")
    records = found.where("kind = 'record'").select("run_id", F.col("line_no").alias("first_no"), F.col("line").alias("record"))
    schemas = found.where("kind = 'schema'").select("run_id", "line_no", "line").join(pairs, ["run_id", "line_no"]).join(records, ["run_id", "first_no"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = message_writer()
        for batch in batches:
            new = [
                write(output_schema(parse_message(line), parse_message(record)["record"], renames, key, sql_types))
                for line, record in zip(batch.column("line").to_pylist(), batch.column("record").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column("run_id"), batch.column("line_no"), pa.array(new, pa.string())], ["run_id", "line_no", "line"])

    described = schemas.select("run_id", "line_no", "line", "record").mapInArrow(describe, "run_id string, line_no long, line string")
    passed = found.where(F.col("kind").isin("record", "other")).select("run_id", "line_no", "line")
    return passed.unionByName(described), found.where("kind = 'failed'").select("run_id", "line_no", "stream", "error", "line")
