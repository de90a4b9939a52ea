"""Encode a table as a message log: SCHEMA, one RECORD per row, then STATE."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators.ordering import number_rows

RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
}


def json_schema_property(dt: T.DataType) -> dict:
    """JSON Schema of a Spark type as a message log declares it: ``[type, "null"]``, formats for dates and times.

    Arrays and objects are declared without element or field schemas.
    """
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return {"type": ["integer", "null"]}
    if isinstance(dt, (T.DecimalType, T.DoubleType, T.FloatType)):
        return {"type": ["number", "null"]}
    if isinstance(dt, T.BooleanType):
        return {"type": ["boolean", "null"]}
    if isinstance(dt, T.DateType):
        return {"type": ["string", "null"], "format": "date"}
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return {"type": ["string", "null"], "format": "date-time"}
    if isinstance(dt, T.ArrayType):
        return {"type": ["array", "null"]}
    if isinstance(dt, (T.StructType, T.MapType)):
        return {"type": ["object", "null"]}
    return {"type": ["string", "null"]}


def schema_message(stream: str, schema: T.StructType, key: Sequence[str]) -> str:
    return json.dumps(
        {
            "type": "SCHEMA",
            "stream": stream,
            "schema": {"type": "object", "properties": {f.name: json_schema_property(f.dataType) for f in schema.fields}},
            "key_properties": list(key),
        },
        separators=(",", ":"),
    )


def encode_table(df: DataFrame, stream: str, key: Sequence[str], order: Sequence[str], state: dict | None = None) -> DataFrame:
    """``(seq, line)``: a SCHEMA at 1, one RECORD per row in ``order``, then a final STATE.

    Records keep nulls, decimals exact and timestamps with six fractional
    digits and an offset.  Sequence numbers are assigned without a
    single-task window.
    """
    spark = df.sparkSession
    record = F.to_json(
        F.struct(F.lit("RECORD").alias("type"), F.lit(stream).alias("stream"), F.struct(*df.columns).alias("record")),
        RECORD_JSON_OPTIONS,
    )
    records = number_rows(df, list(order), name="seq", start=2).select("seq", record.alias("line"))
    n = records.agg(F.max("seq")).collect()[0][0] or 1
    head = spark.createDataFrame([(1, schema_message(stream, df.schema, key))], "seq bigint, line string")
    tail = spark.createDataFrame(
        [(n + 1, json.dumps({"type": "STATE", "value": state or {}}, separators=(",", ":")))], "seq bigint, line string"
    )
    return head.unionByName(records).unionByName(tail)


def write_lines(lines: DataFrame, path: str, per: str | None = None) -> None:
    """Write the lines as text files sorted by ``seq`` (file names sort in sequence order).

    With ``per`` (e.g. ``run_id``), each value gets its own folder.
    """
    if per:
        lines.repartitionByRange(per, "seq").sortWithinPartitions(per, "seq").select(per, "line").write.partitionBy(per).text(path)
    else:
        lines.orderBy("seq").select("line").write.text(path)
