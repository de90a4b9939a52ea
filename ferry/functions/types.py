"""Type mapping: destination SQL types, native column types and JSON Schema types."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PARAM = re.compile(r"^\s*([a-z ]+?)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?\s*$")

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


class UnsupportedType(ValueError):
    pass


def sql_type_to_spark(sql_type: str) -> T.DataType:
    """Spark type used to carry a destination SQL type (e.g. ``numeric(8,2)``)."""
    t = sql_type.strip().lower()
    if t.endswith("[]"):
        return T.ArrayType(sql_type_to_spark(t[:-2]))
    m = _PARAM.match(t)
    if not m:
        return T.StringType()
    base, p, s = m.group(1), m.group(2), m.group(3)
    if base in ("smallint", "int2"):
        return T.ShortType()
    if base in ("integer", "int", "int4"):
        return T.IntegerType()
    if base in ("bigint", "int8"):
        return T.LongType()
    if base in ("real", "float4"):
        return T.FloatType()
    if base in ("double precision", "float8"):
        return T.DoubleType()
    if base in ("boolean", "bool"):
        return T.BooleanType()
    if base in ("numeric", "decimal"):
        if p is None:
            return T.DecimalType(38, 18)
        if int(p) > 38:
            raise UnsupportedType(f"{sql_type}: precision above 38")
        return T.DecimalType(int(p), int(s or 0))
    if base == "date":
        return T.DateType()
    if base in ("timestamp", "timestamp without time zone"):
        return T.TimestampNTZType()
    if base in ("timestamptz", "timestamp with time zone"):
        return T.TimestampType()
    if base == "bytea":
        return T.BinaryType()
    return T.StringType()


def sql_type_check(sql_type: str, c: Column) -> tuple[Column, Column]:
    """(cast value, fits) for a value carried into ``sql_type``; nulls always fit."""
    t = sql_type.strip().lower()
    target = sql_type_to_spark(t)
    m = _PARAM.match(t)
    base = m.group(1) if m else t
    if isinstance(target, T.StringType):
        value = c.cast("string")
        fits = F.lit(True)
        if base in ("varchar", "character varying", "char", "character", "bpchar") and m and m.group(2):
            fits = F.length(value) <= int(m.group(2))
        elif base == "uuid":
            fits = value.rlike(UUID_PATTERN)
        return value, c.isNull() | fits
    value = c.try_cast(target)
    return value, c.isNull() | value.isNotNull()


def type_sql(dt: T.DataType) -> str:
    """Upper-case SQL spelling of a Spark type, e.g. ``ARRAY<INT>``, ``STRUCT<city:STRING>``."""
    if isinstance(dt, T.StructType):
        return "STRUCT<" + ",".join(f"{f.name}:{type_sql(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"ARRAY<{type_sql(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"MAP<{type_sql(dt.keyType)},{type_sql(dt.valueType)}>"
    if isinstance(dt, T.DecimalType):
        return f"DECIMAL({dt.precision},{dt.scale})"
    names = {
        T.ShortType: "SMALLINT", T.IntegerType: "INT", T.LongType: "BIGINT", T.ByteType: "TINYINT",
        T.FloatType: "FLOAT", T.DoubleType: "DOUBLE", T.BooleanType: "BOOLEAN", T.StringType: "STRING",
        T.DateType: "DATE", T.TimestampType: "TIMESTAMP", T.TimestampNTZType: "TIMESTAMP_NTZ",
        T.BinaryType: "BINARY", T.VariantType: "VARIANT",
    }
    for k, v in names.items():
        if isinstance(dt, k):
            return v
    return dt.simpleString().upper()


# Native udt_name -> Spark type for a typed read or write (PostgreSQL names).
_NATIVE_SIMPLE = {
    "int2": "SMALLINT", "int4": "INT", "int8": "BIGINT", "float4": "FLOAT", "float8": "DOUBLE",
    "bool": "BOOLEAN", "text": "STRING", "varchar": "STRING", "bpchar": "STRING", "uuid": "STRING",
    "citext": "STRING", "json": "STRING", "jsonb": "STRING", "time": "STRING", "interval": "STRING",
    "date": "DATE", "timestamp": "TIMESTAMP_NTZ", "timestamptz": "TIMESTAMP", "bytea": "BINARY",
}


def native_spark_type(udt: Column, precision: Column, scale: Column) -> Column:
    """Spark type name for a native column, as a Column expression.

    ``numeric`` takes its precision and scale (DECIMAL(38,18) when unknown);
    a name starting with '_' is an array of the rest; anything else is STRING.
    """

    def scalar(u: Column) -> Column:
        e = F.when(u == "numeric", F.when(precision.isNull(), F.lit("DECIMAL(38,18)")).otherwise(
            F.format_string("DECIMAL(%d,%d)", precision, F.coalesce(scale, F.lit(0)))))
        for k, v in _NATIVE_SIMPLE.items():
            e = e.when(u == k, F.lit(v))
        return e.otherwise(F.lit("STRING"))

    elem = F.substring(udt, 2, 1 << 20)
    return F.when(udt.startswith("_"), F.concat(F.lit("ARRAY<"), scalar(elem), F.lit(">"))).otherwise(scalar(udt))


def json_schema_spark_type(type_name: Column, fmt: Column, item_type: Column) -> Column:
    """Spark type name implied by a JSON Schema type, its format and its items' type."""

    def base(t: Column, f: Column | None) -> Column:
        e = (
            F.when(t == "boolean", F.lit("BOOLEAN"))
            .when(t == "integer", F.lit("BIGINT"))
            .when(t == "number", F.lit("DOUBLE"))
            .when(t == "object", F.lit("VARIANT"))
        )
        if f is not None:
            e = e.when((t == "string") & (f == "date"), F.lit("DATE")).when(
                (t == "string") & (f == "date-time"), F.lit("TIMESTAMP")
            )
        return e.otherwise(F.lit("STRING"))

    return F.when(
        type_name == "array",
        F.concat(F.lit("ARRAY<"), F.when(item_type.isNull(), F.lit("STRING")).otherwise(base(item_type, None)), F.lit(">")),
    ).otherwise(base(type_name, fmt))
