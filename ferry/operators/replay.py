"""Loads message logs of many streams into one keyed table, each record by the schema that precedes it in its run."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.json import digits_to_long, text_timestamp
from ferry.operators.columns import METADATA_PREFIX
from ferry.operators.messages import message_writer, parse_message
from ferry.operators.ordering import carry_forward
from ferry.operators.rows import ship_library
from ferry.sources.messages import DEFAULT_STREAM

_READ = (
    "run_id string, line_no long, stream string, schema string, row string, parts map<string,string>, too_long string,"
    " lsn string, extracted_at string, deleted_at string"
)


def declared_message(message: dict, renames: Mapping[str, str], key: Sequence[str], sql_types: Mapping[str, str]) -> dict:
    """A SCHEMA message without metadata columns, with new names, the key among its columns and declared SQL types."""
    schema = message.get("schema") if isinstance(message.get("schema"), dict) else {}
    declared = schema.get("properties") if isinstance(schema.get("properties"), dict) else {}
    properties = {renames.get(k, k): v for k, v in declared.items() if not k.startswith(METADATA_PREFIX)}
    for name, kind in sql_types.items():
        if isinstance(properties.get(name), dict):
            properties[name] = {**properties[name], "x-sql-datatype": kind}
    return {**message, "schema": {**schema, "properties": properties}, "key_properties": [k for k in key if k in properties]}


def _text(value) -> str | None:
    return None if value is None else value if isinstance(value, str) else json.dumps(value)


def _read(lines: DataFrame, renames: Mapping[str, str], key: Sequence[str], sql_types: Mapping[str, str], longest: Mapping[str, int]) -> DataFrame:
    """SCHEMA and RECORD messages of all streams: rewritten schemas, and records with the parts that a key may have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = message_writer()

        def read(run_id: str, line_no: int, line: str | None) -> tuple | None:
            message = parse_message((line or "").strip(" \t\n\r"))
            kind = message.get("type") if message else None
            kind = kind.upper() if isinstance(kind, str) else None
            if kind not in ("SCHEMA", "RECORD"):
                return None
            stream = _text(message.get("stream"))
            place = run_id, line_no, DEFAULT_STREAM if stream is None else stream
            if kind == "SCHEMA":
                return *place, write(declared_message(message, renames, key, sql_types)), *[None] * 6
            record = message.get("record") if isinstance(message.get("record"), dict) else {}
            row = {renames.get(k, k): v for k, v in record.items() if not k.startswith(METADATA_PREFIX)}
            parts = [(k, write({"v": row[k]})[6:-1]) for k in key if row.get(k) is not None]
            over = next((k for k, n in longest.items() if len(_text(row.get(k)) or "") > n), None)
            return *place, None, write(row), parts, over, *(_text(record.get(METADATA_PREFIX + x)) for x in ("lsn", "extracted_at", "deleted_at"))

        names = [x.split()[0] for x in _READ.split(", ")]
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), *[pa.string()] * 4]
        for batch in batches:
            found = [x for x in map(read, *(batch.column(c).to_pylist() for c in ("run_id", "line_no", "line"))) if x]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found) if found else [[]] * len(types), types)], names)

    ship_library()
    return lines.select("run_id", "line_no", "line").mapInArrow(run, _READ)


def replay(
    lines: DataFrame, key: Sequence[str], renames: Mapping[str, str] | None = None, sql_types: Mapping[str, str] | None = None,
    longest: Mapping[str, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The latest record of every stream and key, ``(stream, key, row, run_id, line_no)``, and the records set aside.

    A record belongs to its stream's last SCHEMA before it in its run, and its key is the part of ``key`` that this
    schema has.  It is set aside without such a schema (``no_schema``) or key (``no_key``), with a null in the key
    (``null_key``) or with a text longer than ``longest`` allows (``too_long``).  The highest log position wins, then
    the latest extraction, run and line; a winner that was deleted at its source leaves no row.
    """
    found = _read(lines, dict(renames or {}), list(key), dict(sql_types or {}), dict(longest or {}))
    placed = found.withColumn("place", F.to_json(F.array("run_id", "stream")))
    records = carry_forward(placed, "place", "line_no", "schema").where(F.col("row").isNotNull())
    names = F.from_json("schema", "key_properties array<string>")["key_properties"]
    member = lambda k: F.concat(F.to_json(F.array(k)).substr(F.lit(2), F.length(F.to_json(F.array(k))) - 2), F.lit(":"), F.element_at("parts", k))
    reason = (
        F.when(F.col("schema").isNull(), "no_schema")
        .when(F.size("names") == 0, "no_key")
        .when(F.exists("names", lambda k: ~F.map_contains_key("parts", k)), "null_key")
        .when(F.col("too_long").isNotNull(), "too_long")
    )
    judged = records.withColumn("names", names).withColumn("reason", reason)
    keyed = judged.where(F.col("reason").isNull()).withColumn("key", F.concat(F.lit("{"), F.array_join(F.transform("names", member), ","), F.lit("}")))
    order = [digits_to_long("lsn").alias("lsn"), text_timestamp("extracted_at").alias("extracted_at"), "run_id", "line_no"]
    latest = keyed.groupBy("stream", "key").agg(F.max(F.struct(*order, text_timestamp("deleted_at").alias("deleted_at"), "row")).alias("w"))
    kept = latest.where(F.col("w.deleted_at").isNull()).select("stream", "key", "w.row", "w.run_id", "w.line_no")
    return kept, judged.where(F.col("reason").isNotNull()).select("run_id", "line_no", "stream", "reason", "row")
